"""Find credentials in texts, and tell live-looking ones from examples that are copied widely.

Patterns propose candidates: values assigned to a telling name, access keys,
long hexadecimal runs, and other long opaque strings. For every candidate value the
whole corpus is asked how many owners and repositories hold it. A value that
more than ``COMMON_OWNERS`` owners share is an example from some documentation;
one that stays with its owner looks live. Opaque strings only count if they do.

Everything runs as DataFrame expressions. Ownership is counted in steps that
combine before each shuffle, so a value in very many documents is cheap. Spans
count characters and exclude their end. Null and empty texts have none. Rows
without an owner count as one owner together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityforge.llm.texts import durable, mark_likely, read_corpus, with_text

COMMON_OWNERS = 2
PLACEHOLDER = "[secret]"

#: Kind, pattern, and the group that holds the value. The order settles ties.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
    ),
    ("access", "AKIA[A-Z0-9]{16,}", 0),
    ("hex", "[0-9a-f]{24,}", 0),
    ("opaque", r"(?<![A-Za-z0-9+/_=-])(?=[a-zA-Z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{32,}", 0),
)
SHORTEST_ASSIGNED = 6


def _matches(text: Column, pattern: str, group: int) -> Column:
    """The text before each match, as its length; the match's length; and its value."""
    regex = F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length)
    values = F.regexp_extract_all(text, regex, F.lit(group))
    zipped = F.arrays_zip(F.slice(gaps, 1, F.size(lengths)).alias("gap"), lengths.alias("length"), values.alias("value"))
    return F.when(F.rlike(text, regex), zipped)


def _candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """One row per document with its matches by kind; small, and stored, so the texts are read once."""
    text = F.col("text")
    return durable(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
            *(_matches(text, pattern, group).alias(kind) for kind, pattern, group in PATTERNS),
        )
    )


def _spans(found: DataFrame) -> DataFrame:
    """One row per candidate span, with whether its value looks live."""
    parts = [
        found.where(F.col(kind).isNotNull()).select(
            "row", "owner", "repository", F.lit(order).alias("order"), F.lit(kind).alias("kind"), F.posexplode(kind)
        )
        for order, (kind, _, _) in enumerate(PATTERNS)
    ]
    rows = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    so_far = Window.partitionBy("row", "order").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("col.gap") + F.col("col.length")).over(so_far))
    mixed_case = F.col("col.value").rlike("[a-z]") & F.col("col.value").rlike("[A-Z]")
    rows = rows.where(
        F.when(F.col("kind") == "assign", F.length("col.value") >= SHORTEST_ASSIGNED)
        .when(F.col("kind") == "opaque", mixed_case)
        .otherwise(True)
    ).select(
        "row",
        "owner",
        "repository",
        "order",
        "kind",
        (F.col("end") - F.col("col.length")).alias("start"),
        "end",
        F.sha2("col.value", 256).alias("value_hash"),
    )
    holders = rows.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
    holders = holders.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    holders = holders.groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = F.col("owners") <= COMMON_OWNERS
    return rows.join(holders, "value_hash").withColumn("live", live).where((F.col("kind") != "opaque") | live)


def _by_document(found: DataFrame) -> DataFrame:
    """``spans`` of each document that has any, in order; an opaque string within another span is left out."""
    fields = F.struct("start", "order", "end", "kind", "live", "owners", "repositories")
    spans = _spans(found).groupBy("row").agg(F.sort_array(F.collect_list(fields)).alias("all"))
    lone = "filter(all, s -> s.kind != 'opaque' or not exists(all, t -> t.kind != 'opaque' and t.start < s.end and s.start < t.end))"
    return spans.select(F.col("row").alias("span_row"), F.expr(lone).alias("spans"))


def find_secrets(docs: DataFrame, *, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` of every document.

    A span has ``start``, ``end``, ``kind``, whether it looks ``live``, and the
    numbers of ``owners`` and ``repositories`` that hold its value.
    """
    found = _candidates(docs, owner, repository)
    spans = _by_document(found)
    joined = found.join(spans, F.col("row") == F.col("span_row"), "left")
    return joined.select("doc_id", "text_hash", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def redact_live(docs: DataFrame) -> DataFrame:
    """``docs`` with live-looking credentials in ``text`` replaced; ``n_chars`` follows where that happened."""
    live = F.filter("spans", lambda s: s.live)
    found = find_secrets(docs).select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"), live.alias("cuts"))
    found = found.where(F.size("cuts") > 0).dropDuplicates(["in_doc", "in_text"])
    # Few documents have such credentials. The others pass without a shuffle.
    found = durable(found)
    rows = mark_likely(docs, F.xxhash64("text"), found, "in_text")
    same = F.col("row.doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64("row.text") == F.col("in_text"))
    cut = F.expr(
        f"""aggregate(cuts, named_struct('at', 0L, 'out', ''),
            (a, s) -> if(s.start >= a.at,
                named_struct('at', s.end, 'out',
                    concat(a.out, substring(row.text, int(a.at) + 1, int(s.start - a.at)), '{PLACEHOLDER}')),
                named_struct('at', greatest(a.at, s.end), 'out', a.out)),
            a -> concat(a.out, substring(row.text, int(a.at) + 1)))"""
    )
    joined = rows.where("likely").join(found, same, "left").withColumn("cut", F.when(F.col("cuts").isNotNull(), cut))
    return rows.where("not likely").select("row.*").union(with_text(joined, "cut"))


def secret_report(spark, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the spans by pattern, and all spans."""
    found = find_secrets(read_corpus(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(text(F.filter("spans", lambda s: s.kind != "opaque")), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"),
    )
