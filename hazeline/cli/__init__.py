"""Command-line interface for launching jobs from a scheduler."""
