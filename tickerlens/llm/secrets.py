"""Find credentials in text, single ones and those made of several parts.

Passwords and tokens in assignments, access key ids and long hexadecimal
strings are reported wherever they stand.  Weaker candidates (an account
name, an endpoint, a bare random-looking string) mean little alone: they are
linked by an interval join within their document and reported only when a
complementary part stands close by.  Text does not vouch for itself: a weak
candidate is no complement of another that it overlaps, and the path of a link
is none of links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import ROW, let, table, with_row_key
from tickerlens.session import materialize

#: Kinds in reporting order: pattern, the group whose length counts, its least length.
STRONG = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "identifier": (
        r"""(?i:access_key_id|client_id|account|username|user|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@-]+)""",
        1,
        4,
    ),
    # A scheme is short and starts no later than its first letter, so a long run of letters is read once.
    "endpoint": (r"""(?<![a-z])[a-z][a-z0-9+.-]{0,30}://[^\s"'<>]+""", 0, 10),
    "key": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
KINDS = [*STRONG, *WEAK]
#: Characters between the starts of two parts that belong together.
REACH = 300
#: A key that stands in an endpoint, such as the path of a link.
PATH = "path"
ROLES = [*KINDS, PATH]
#: For each weak role, the roles that complete it.
COMPLEMENTS = {
    "identifier": ["assign", "key", PATH, "hex"],
    "endpoint": ["assign", "key", "access"],
    "key": ["access", "identifier", "endpoint"],
    PATH: ["access", "identifier"],
}
#: Matches whose spans are gathered at once.
GROUP = 200
SPANS = "array<struct<start: bigint, end: bigint>>"


def match_spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end (code points, end exclusive) of the leftmost, not
    overlapping matches whose ``group`` has ``least`` characters or more.

    The pieces between the matches give the positions.
    """
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"),
        found.alias("found"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.when(F.length(part["value"]) >= least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    def join(state: Column, group: Column) -> Column:
        moved = F.transform(group["spans"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + group["at"]).alias("at"), F.concat(state["groups"], F.array(moved)).alias("groups"))

    # Spans are gathered in groups, because adding to an array copies it.
    none = F.lit(0).cast("long").alias("at")
    first = F.struct(none, F.array().cast(SPANS).alias("spans"))
    groups = let(
        parts,
        lambda p: F.transform(
            F.sequence(F.lit(0), F.floor((F.size(p) - 1) / GROUP).cast("int")),
            lambda i: F.aggregate(F.slice(p, i * GROUP + 1, F.lit(GROUP)), first, step),
        ),
    )
    spans = F.aggregate(groups, F.struct(none, F.array().cast(f"array<{SPANS}>").alias("groups")), join, lambda state: F.flatten(state["groups"]))
    return F.when(F.regexp_like(text, regex), spans).otherwise(F.array().cast(SPANS))


def _tagged(kind: int, rule: tuple[str, int, int]) -> Column:
    return F.transform(match_spans(F.col("text"), *rule), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))


def credential_spans(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per document: ``keys`` and ``spans``, an array of
    ``kind, start, end`` sorted by start, then by kind in ``KINDS`` order.

    ``keys`` are columns that name a row.  NULL and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(*keys, text.alias("text")).select(
        *keys,
        F.concat(*(_tagged(i, rule) for i, rule in enumerate([*STRONG.values(), *WEAK.values()]))).alias("parts"),
    )
    parts = found.select(*keys, F.inline_outer("parts").alias("kind", "start", "end"))

    ordered = Window.partitionBy(*keys).orderBy("start")
    link_end = F.max(F.when(F.col("kind") == KINDS.index("endpoint"), F.col("end"))).over(ordered)
    in_link = (F.col("kind") == KINDS.index("key")) & (link_end > F.col("start"))
    parts = parts.withColumn("role", F.when(in_link, ROLES.index(PATH)).otherwise(F.col("kind")))

    # Interval join: parts of one document whose starts lie within REACH.  Range
    # frames answer it for every part without listing pairs: a weak complement
    # must end before the part starts, or start after the part ends.
    behind, near, ahead = (ordered.rangeBetween(*reach) for reach in ((-REACH, 0), (-REACH, REACH), (0, REACH)))
    completed = F.lit(False)
    for role, others in COMPLEMENTS.items():
        strong = F.col("role").isin([ROLES.index(o) for o in others if o in STRONG])
        weak = F.col("role").isin([ROLES.index(o) for o in others if o not in STRONG])
        beside = (
            F.max(strong).over(near)
            | F.coalesce(F.min(F.when(weak, F.col("end"))).over(behind) <= F.col("start"), F.lit(False))
            | F.coalesce(F.max(F.when(weak, F.col("start"))).over(ahead) >= F.col("end"), F.lit(False))
        )
        completed = completed | ((F.col("role") == ROLES.index(role)) & beside)
    reported = (F.col("kind") < len(STRONG)) | completed
    return (
        parts.withColumn("reported", reported)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.when(F.col("reported"), F.struct("start", "kind", "end")))).alias("spans"))
        .withColumn(
            "spans",
            F.transform(
                "spans",
                lambda s: F.struct(F.get(F.lit(KINDS), s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
            ),
        )
    )


def redact_credentials(docs: DataFrame, mark: str = "[credential]") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``mark``.

    All rows and columns stay; overlapping spans become one mark.
    """
    docs = with_row_key(docs)
    spans = credential_spans(docs, ROW).where(F.size("spans") > 0).withColumnRenamed("spans", "_spans")
    joined = docs.join(materialize(spans, "credential-spans"), ROW, "left")

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(
            span["start"] >= state["at"],
            F.struct(span["end"].alias("at"), F.concat(state["done"], before, F.lit(mark)).alias("done")),
        ).otherwise(F.struct(F.greatest(span["end"], state["at"]).alias("at"), state["done"].alias("done")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
    rest = lambda state: F.concat(state["done"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.length("text")))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", start, step, rest))
    return joined.withColumn("text", text).drop("_spans", *ROW)


def scan_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credential counts and spans of every document."""
    docs = table(spark, root, "documents").withColumn("_row", F.monotonically_increasing_id())
    found = credential_spans(docs, ["_row", "doc_id"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(list(STRONG)))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
