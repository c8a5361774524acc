"""Extract the main text of web pages by inferring a template for each of a host's layouts.

A token is a container or a text block together with its path in the page; a container also yields
a token for its index among similar siblings. Tokens generated by the same part of a template occur
equally often on every page of a layout, so they share an occurrence vector and form an equivalence
class (Arasu and Garcia-Molina, 2003). The frequent, properly nested classes make up the template,
and the remaining text fills its slots.

Vectors are compared by an order-independent sum of hashes, so every page contributes to its
template without any task collecting all of a host's pages. A template can grow with its host, so
it is never stored in a single row: each page is joined only to the part for its own containers.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.articles import Template, extract_article_blocks
from hazeline.llm.frames import KEY_BROADCAST_BYTES, Workspace
from hazeline.llm.markup import Page, read_page, hash_token
from hazeline.llm.words import split_batches
from hazeline.operators.skew import join_lookup

# Minimum pages a class must occur on to be part of a template, regardless of the host's size.
MIN_PAGES = 3

# Minimum pages that must share a text for it to be treated as template text.
MIN_TEXT_PAGES = 4

# A role is a list if its count varies by at least this much across pages; optional parts vary less.
_LIST_SPREAD = 3

_TOKEN_FIELDS = ("token", "container", "slot", "prose_chars", "position", "times")


def extract_articles(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article's ``blocks`` and ``text`` for each page.

    Character references are decoded, whitespace within a block is collapsed, and ``text`` is the
    blocks joined by single spaces in page order. Every input row produces one output row, including
    duplicates and rows with a null id. Null or empty ``html`` yields no blocks, and long pages are
    not truncated. A page with no host or too few sibling pages falls back to its own markup. Ties
    in slot weight go to the first slot. Other columns are ignored.
    """
    df = _with_hosts(pages)
    with Workspace(pages.sparkSession, "templates") as workspace:
        counts = _with_scopes(workspace.keep(_token_counts(df)), min_pages)
        template_tokens = _select_template_tokens(
            workspace.keep(_token_vectors(counts)), min_pages
        )
        templates = _templates(template_tokens, counts)
        df = join_lookup(_with_shapes(df), templates, ["shape"], "text", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            template_cache, articles = {}, []
            shapes = batch["shape"].to_pylist()
            html_pages = batch["text"].to_pylist()
            for row_index, (shape, html) in enumerate(
                zip(shapes, html_pages, strict=True)
            ):
                if shape not in template_cache:
                    template_cache[shape] = _template_from_row(batch, row_index)
                articles.append(
                    extract_article_blocks(read_page(html or ""), template_cache[shape])
                )
            blocks = pa.array(articles, pa.list_(pa.string()))
            yield batch.select(["page_id", "url"]).append_column("blocks", blocks)

    extracted = df.mapInArrow(extract, "page_id LONG, url STRING, blocks ARRAY<STRING>")
    return extracted.withColumn("text", F.array_join("blocks", " "))


def _template_from_row(batch: pa.RecordBatch, row_index: int) -> Template:
    names = "slots", *Template._fields
    slots, weights, texts, support, *sets = (
        batch[name][row_index].as_py() or [] for name in names
    )
    ranks = {token: rank for rank, token in enumerate(texts)}
    weights, support = (
        dict(zip(slots, values, strict=True)) for values in (weights, support)
    )
    return Template(weights, ranks, support, *map(frozenset, sets))


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    host = F.lower(
        F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1)
    )
    return pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        F.when(host != "", F.xxhash64(host)).alias("host"),
        F.col("html").cast("string").alias("text"),
    )


def _extract_tokens(page: Page) -> list[tuple[int, ...]]:
    """Return distinct tokens as ``_TOKEN_FIELDS`` tuples; a role or slot is its own container."""
    occurrences = [
        (token_id, token_id, token_id, 0)
        for c in page.containers
        for token_id in (c.role, c.slot)
    ]
    for block in page.blocks:
        container = page.containers[block.container]
        token = hash_token(container.role, block.text)
        occurrences.append((token, container.role, container.slot, block.prose_chars))
    tokens = {}
    for position, fields in enumerate(occurrences):
        tokens.setdefault(fields[0], [*fields, position, 0])[-1] += 1
    return [tuple(fields) for fields in tokens.values()] if page.blocks else []


def _fingerprint_page(page: Page) -> tuple[int, int]:
    """Return hashes of a page's layout and its shape (the layout plus all the page's slots).

    A layout is identified by the headline's slot and the roles directly inside the wrappers:
    containers without text that enclose the headline or the whole page. Boilerplate, list
    lengths and article sections vary within a layout, so they are ignored.
    """
    containers = page.containers
    headline = next((index for index, c in enumerate(containers) if c.tag == "h1"), 0)
    text_containers = {block.container for block in page.blocks}
    children_by_parent = [[] for _ in containers]
    for index, container in enumerate(containers):
        if index and not container.furniture:
            children_by_parent[container.parent].append(index)
    layout_tokens = {containers[headline].slot}
    wrappers = [0]
    for index in wrappers:
        children = children_by_parent[index]
        if (
            index in text_containers
            or headline in children
            or containers[index].tag == "article"
        ):
            break
        layout_tokens.update(containers[i].role for i in children)
        wrappers += [
            i
            for i in children
            if len(children) == 1 or i <= headline <= containers[i].last
        ]
    layout = hash_token(0, str(sorted(layout_tokens)))
    return layout, hash_token(layout, str(sorted(c.slot for c in containers)))


def _hash_with_host(col_name: str) -> Column:
    """Hash a layout or shape fingerprint with the host so that it differs between hosts."""
    return F.when(F.col("host").isNotNull(), F.xxhash64("host", col_name))


def _with_shapes(rows: DataFrame) -> DataFrame:
    def add_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shapes = [
                _fingerprint_page(read_page(html or ""))[1]
                for html in batch["text"].to_pylist()
            ]
            yield batch.append_column("shape", pa.array(shapes, pa.int64()))

    fingerprinted = rows.mapInArrow(add_shapes, f"{rows.schema.toDDL()}, shape LONG")
    return fingerprinted.withColumn("shape", _hash_with_host("shape"))


def _token_counts(rows: DataFrame) -> DataFrame:
    """Count tokens per layout over pages with text; roles and slots are also grouped by shape."""
    token_list_type = pa.list_(
        pa.struct([(name, pa.int64()) for name in _TOKEN_FIELDS])
    )
    parsed_type = pa.struct(
        {"layout": pa.int64(), "shape": pa.int64(), "tokens": token_list_type}
    )

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            pages = map(read_page, batch["text"].to_pylist())
            parsed = pa.array(
                [(*_fingerprint_page(page), _extract_tokens(page)) for page in pages],
                parsed_type,
            )
            yield batch.drop_columns("text").append_column("parsed", parsed)

    fields = ", ".join(f"{name}: LONG" for name in _TOKEN_FIELDS)
    parsed_ddl = f"STRUCT<layout: LONG, shape: LONG, tokens: ARRAY<STRUCT<{fields}>>>"
    valid_pages = rows.filter("host IS NOT NULL AND text IS NOT NULL").select(
        "host", F.xxhash64("page_id", "url", "text").alias("page"), "text"
    )
    tokens = valid_pages.mapInArrow(
        tokenise, f"host LONG, page LONG, parsed {parsed_ddl}"
    )
    fingerprints = [
        _hash_with_host(f"parsed.{name}").alias(name) for name in ("layout", "shape")
    ]
    occurrences = tokens.select(
        "host", "page", *fingerprints, F.inline("parsed.tokens")
    )
    shape = F.when(F.col("token") == F.col("container"), F.col("shape")).alias("shape")
    return occurrences.groupBy("host", "layout", shape, "container", "token").agg(
        F.sum(F.hash("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("times").alias("times"),
        F.min("times").alias("fewest"),
        F.max("times").alias("most"),
        F.min("slot").alias("slot"),
        F.sum("position").alias("positions"),
        F.max("prose_chars").alias("prose_chars"),
    )


def _with_scopes(counts: DataFrame, min_pages: int) -> DataFrame:
    """Add the ``scope`` a layout's template is inferred from and the ``scopes`` it contributes to.

    By default a layout is its own scope. One with too few pages to identify its static text may be
    a variant of another, so it falls back to all of its host's pages.
    """
    has_enough_pages = F.sum("pages") >= max(min_pages, MIN_TEXT_PAGES)
    scope = F.when(has_enough_pages, F.col("layout")).otherwise(F.col("host"))
    layouts = (
        counts.filter("token = 0").groupBy("host", "layout").agg(scope.alias("scope"))
    )
    pooled_hosts = (
        layouts.filter("scope = host")
        .select("host", F.col("scope").alias("pool"))
        .distinct()
    )
    scopes = F.array_distinct(F.array("scope", F.coalesce("pool", "scope")))
    layouts = join_lookup(
        layouts, pooled_hosts, ["host"], "layout", "left", KEY_BROADCAST_BYTES
    )
    lookup = layouts.select("layout", "scope", scopes.alias("scopes"))
    return join_lookup(
        counts, lookup, ["layout"], "token", "inner", KEY_BROADCAST_BYTES
    )


def _token_vectors(counts: DataFrame) -> DataFrame:
    """Aggregate tokens per scope, with a hash of each occurrence ``vector`` over its pages."""
    exploded = counts.withColumn("scope", F.explode("scopes"))
    return exploded.groupBy("scope", "container", "token").agg(
        F.sum("vector").alias("vector"),
        F.sum("pages").alias("pages"),
        F.sum("times").alias("times"),
        (F.max("most") - F.min("fewest")).alias("spread"),
        F.min("slot").alias("slot"),
        (F.sum("positions") / F.sum("pages")).alias("position"),
        F.max("prose_chars").alias("prose_chars"),
    )


def _select_template_tokens(tokens: DataFrame, min_pages: int) -> DataFrame:
    """Select the frequent roles and slots, and the text tokens of valid equivalence classes.

    A class is valid if each of its texts occurs on every page that has its container, so that the
    whole class nests in the page tree. This excludes passages that articles merely share. If a
    class has text that repeats within pages, its containers are flagged as ``record``. A slot's
    ``weight`` is its distinct prose length per page: repeated text counts once.
    """
    is_container = F.col("token") == F.col("container")
    prose_stats = tokens.groupBy("scope", F.col("slot").alias("container")).agg(
        F.sum("prose_chars").alias("prose"),
        F.max(F.when(is_container, F.col("pages"))).alias("container_pages"),
    )
    containers = prose_stats.withColumn(
        "weight", F.col("prose") / F.col("container_pages")
    )
    frequent_tokens = tokens.filter(F.col("pages") >= min_pages)
    class_window = Window.partitionBy("scope", "vector", "pages", "times")
    is_nested = F.bool_and(F.col("pages") == F.col("container_pages")).over(
        class_window
    )
    is_valid = is_nested & (F.col("pages") >= MIN_TEXT_PAGES)
    is_record = (
        is_valid
        & F.bool_or(~is_container).over(class_window)
        & (F.col("times") > F.col("pages"))
    )
    flagged_tokens = frequent_tokens.join(
        containers, ["scope", "container"]
    ).withColumns({"valid": is_valid, "record": is_record & is_container})
    return flagged_tokens.filter(is_container | F.col("valid"))


def _templates(tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per shape, with its ``Template`` fields as arrays.

    A row holds only the shape's own containers, each with its texts in page order. Those texts are
    on every page that has the container, so a row never has more tokens than a page of its shape.
    """

    def collect_containers(flag_col: str) -> Column:
        return F.collect_list(F.when(F.col(flag_col), F.col("container")))

    is_container = F.col("token") == F.col("container")
    texts = F.sort_array(
        F.collect_list(F.when(~is_container, F.struct("position", "token")))
    )
    containers = tokens.groupBy("scope", "container").agg(
        F.max("weight").alias("weight"),
        F.max("container_pages").alias("pages"),
        texts["token"].alias("texts"),
        F.bool_or(is_container & (F.col("spread") >= _LIST_SPREAD)).alias("list"),
        F.bool_or("record").alias("record"),
    )
    shapes = counts.filter("shape IS NOT NULL").select("shape", "scope", "container")
    shape_containers = join_lookup(shapes, containers, ["scope", "container"], "shape")
    slots = F.sort_array(F.collect_list(F.struct("container", "weight", "pages")))
    return shape_containers.groupBy("shape").agg(
        slots["container"].alias("slots"),
        slots["weight"].alias("weights"),
        F.flatten(F.collect_list("texts")).alias("texts"),
        slots["pages"].alias("support"),
        collect_containers("list").alias("lists"),
        collect_containers("record").alias("records"),
    )
