"""Reprocess quarantined rows with more lenient parsing rules than the standard load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import extract_timestamp
from hazeline.lineage import checkpoint
from hazeline.operators.calendar import reading_dates
from hazeline.operators.cleaning import add_text_columns
from hazeline.operators.conform import conform_to_schema
from hazeline.operators.constraints import all_not_null
from hazeline.operators.dedup import get_latest_per_key
from hazeline.operators.skew import join_lookup
from hazeline.schema import KEY, SITE, TEXT_READING_SCHEMA
from hazeline.sources.warehouse import Warehouse


def salvage_rows(quarantined: DataFrame, target: Warehouse) -> DataFrame:
    """Insert and return the repaired rows whose key is not already in the table.

    Repairs are heuristic, so existing rows are never overwritten, and a row is accepted only if
    the table has its site on one of the repaired rows' dates. The quarantine is left unchanged as
    a record of the original input.
    """
    target.ensure()
    repaired = repair_rows(quarantined)
    stored = target.read_dates(reading_dates(repaired))
    sites = stored.select(*SITE).distinct()
    candidates = join_lookup(
        get_latest_per_key(repaired), sites, SITE, "ts_local", "left_semi"
    )
    new_rows = checkpoint(
        candidates.join(stored, list(KEY), "left_anti").select(*repaired.columns)
    )
    target.upsert(new_rows)
    return new_rows


def repair_rows(df: DataFrame) -> DataFrame:
    """Return rows with a complete key after parsing decimal commas and timestamps embedded in text.

    The three derived text columns are recomputed, which also fixes any length violations in them.
    """
    ts = F.coalesce(
        extract_timestamp(F.col("ts_local")), extract_timestamp(F.col("ts_local_str"))
    )
    coords = {name: F.translate(name, ",", ".") for name in SITE}
    normalised = conform_to_schema(df, TEXT_READING_SCHEMA).withColumns(
        {"ts_local": ts, **coords}
    )
    return add_text_columns(conform_to_schema(normalised).filter(all_not_null(*KEY)))
