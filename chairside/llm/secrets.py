"""Secret scanning of versioned texts with a ledger of what has been scanned.

Every version of every path is addressed by the SHA-256 of its text, so copies
and unchanged versions share one blob. The ledger holds a row for each blob and
version of a rule that has met it, found or not. A run scans only the pairs that
the ledger lacks, and findings are joined back to all paths that hold the blob.
All work is done by DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.sources.sinks import read_or_empty


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has at least ``least`` characters.

    Matches are the leftmost ones that don't overlap; one that is too short is
    dropped, and the search goes on behind it. A changed rule gets a new version.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 0
    version: int = 1


#: Runs whose least length is part of the pattern match the same text as dropping short runs would.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Private key headers, tokens of code hosts and signed web tokens.
CREDENTIAL = Rule(
    "credential",
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----|gh[pousr]_[A-Za-z0-9]{36,255}"
    r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
)
RULES = (*BASE_RULES, CREDENTIAL)
SPANS = "array<struct<start:int,end:int>>"
LEDGER = "blob_id string, kind string, rule_version int, spans array<struct<start:int,end:int>>"
#: Matches of a text whose places are added up together.
PART = 200


def match_spans(text: Column, matches: Column, rule: Rule) -> Column:
    """Places of ``matches`` in ``text``, in characters, end exclusive.

    Splitting at the pattern gives the text between the matches, so the lengths
    of both add up to each place.
    """
    rows = F.arrays_zip(
        F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)).alias("gap"),
        matches.alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)).alias("value"),
    )

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["gap"])
        end = start + F.length(row["match"])
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.when(F.length(row["value"]) >= rule.least, found).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    # Each step copies the spans found so far, so a text with many matches is taken in parts, which are moved to their place.
    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    begins = F.sequence(F.lit(1), F.size(matches), F.lit(PART))
    parts = F.transform(begins, lambda begin: F.aggregate(F.slice(rows, begin, PART), first, step))
    ends = F.aggregate(parts, F.array(F.lit(0)), lambda found, part: F.concat(found, F.array(F.element_at(found, -1) + part["at"])))
    moved = lambda part, by: F.transform(part["spans"], lambda x: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end")))
    return F.flatten(F.zip_with(parts, F.slice(ends, 1, F.size(begins)), moved))


def addressed(versions: DataFrame) -> DataFrame:
    """``doc_id`` and ``blob_id`` of each version; a null text counts as empty."""
    return versions.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob_id"))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: ``blob_id``, ``kind``, ``rule_version``, ``spans``.

    One row for each distinct text and rule version that ``ledger`` (rows of
    earlier runs) doesn't hold. Each text is scanned once, however many paths hold it.
    """
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob_id"), text.alias("text")).dropDuplicates(["blob_id"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        done = F.concat_ws("@", "kind", "rule_version")
        seen = ledger.groupBy("blob_id").agg(F.collect_set(done).alias("seen"))
        blobs = blobs.join(seen, "blob_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    new = {rule.kind: ~F.array_contains("seen", f"{rule.kind}@{rule.version}") for rule in rules}
    blobs = blobs.where(reduce(Column.__or__, new.values()))
    # The matches are a column of their own, so each pattern meets a text without findings once.
    matches = {
        f"matches_{rule.kind}": F.when(new[rule.kind], F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        for rule in rules
    }
    found = [
        F.when(
            F.col(f"matches_{rule.kind}").isNotNull(),
            F.struct(
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.version).alias("rule_version"),
                F.when(F.size(f"matches_{rule.kind}") > 0, match_spans(F.col("text"), F.col(f"matches_{rule.kind}"), rule))
                .otherwise(F.array().cast(SPANS))
                .alias("spans"),
            ),
        )
        for rule in rules
    ]
    return blobs.withColumns(matches).select("blob_id", F.inline(F.array_compact(F.array(*found))))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``blob_id`` and ``found`` for each row of ``versions``.

    ``found`` is the sorted array of (start, rule's place in ``rules``, end, kind)
    over the given versions of the rules; it is empty where nothing was found.
    """
    order = {rule.kind: place for place, rule in enumerate(rules)}
    current = reduce(Column.__or__, [(F.col("kind") == rule.kind) & (F.col("rule_version") == rule.version) for rule in rules])
    place = F.element_at(F.create_map(*[F.lit(x) for pair in order.items() for x in pair]), F.col("kind"))
    by_blob = (
        ledger.where(current & (F.size("spans") > 0))
        .select("blob_id", F.transform("spans", lambda x: F.struct(x["start"].alias("start"), place.alias("rule"), x["end"].alias("end"), F.col("kind").alias("kind"))).alias("found"))
        .groupBy("blob_id")
        .agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    )
    nothing = F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    return addressed(versions).join(by_blob, "blob_id", "left").select("doc_id", "blob_id", F.coalesce("found", nothing).alias("found"))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scanned(versions: DataFrame, folder: str) -> DataFrame:
    """The ledger kept in ``folder``, after scanning what it doesn't hold of ``versions`` yet.

    New rows are appended; those of texts that are gone stay, as an old version may return.
    """
    spark = versions.sparkSession
    scan_unseen(versions, read_or_empty(spark, folder, LEDGER)).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def secret_report(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Findings of each row of ``versions``: counts and places by kind.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base rules' findings,
    ``base_sha256`` is the digest of their places and ``spans`` lists all places.
    Null and empty texts have none; repeated rows and ids are reported each.
    """
    found = findings_by_path(versions, ledger)
    base = F.filter("found", lambda x: x["kind"] != CREDENTIAL.kind)
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [
        (F.size("found") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))
