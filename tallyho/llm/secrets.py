"""Secret scan over versioned texts with a ledger of what was scanned before.

Each version's content is addressed by its SHA-256. The ledger keeps, per
content and version of each rule, what was found, so that a later run reads only
contents or rules it has not seen; findings are then joined back to every path
that holds the content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read_table, stored
from tallyho.llm.spans import SPAN, Pattern, span_digest, with_spans
from tallyho.session import fresh_folder
from tallyho.sources.tables import is_dir

BASE_KINDS = ("assign", "access", "hex")
_NAME = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
_SET = r"[\"']?\x20*[:=]\x20*[\"']?"

RULES = (
    Pattern(
        "assign",
        rf"{_NAME}{_SET}[A-Za-z0-9+/_.=-]+",
        rf"{_NAME}[\"']?\x20*[:=]",
        valid=lambda m: F.length(F.regexp_extract(m, rf"^{_NAME}{_SET}([A-Za-z0-9+/_.=-]+)$", 1)) >= 8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{12,}+", "AKIA"),
    Pattern("hex", r"[0-9a-f]{32,}+", "[0-9a-f]{32}"),
    Pattern("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", "PRIVATE KEY-----"),
    Pattern("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", r"\.eyJ"),
)
LEDGER = f"blob string, rules array<string>, spans {SPAN}"


def rule_names(rules: Sequence[Pattern] = RULES) -> Column:
    """What the ledger calls the rules; a rule's new version has all contents scanned by that rule again."""
    return F.array(*[F.lit(f"{r.kind}@{r.version}") for r in rules])


def _kinds(names: Column) -> Column:
    return F.transform(names, lambda name: F.substring_index(name, "@", 1))


def with_blob(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the content address of each text; null counts as empty."""
    return df.withColumn("blob", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text", rules: Sequence[Pattern] = RULES) -> DataFrame:
    """New ledger rows: each content once, scanned by the rules that never read it.

    ``ledger`` has the rows of earlier runs; without one everything is new.
    Copies of a content are reduced before the shuffle, however many there are.
    """
    blobs = with_blob(versions.select(F.coalesce(F.col(text), F.lit("")).alias("text"))).groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        return with_spans(blobs, rules).select("blob", rule_names(rules).alias("rules"), "spans")
    seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("_seen"))
    unread = F.array_except(rule_names(rules), F.coalesce("_seen", F.array().cast("array<string>")))
    blobs = blobs.join(seen, "blob", "left").withColumn("rules", unread).where(F.size("rules") > 0)
    return with_spans(blobs.withColumn("_kinds", _kinds(F.col("rules"))), rules, only="_kinds").select("blob", "rules", "spans")


def findings(versions: DataFrame, ledger: DataFrame, text: str = "text", rules: Sequence[Pattern] = RULES) -> DataFrame:
    """``versions`` with ``spans``, every secret the ledger knows in each one's content.

    Only findings of the given rules in their given versions count. Versions
    without secrets have an empty array; rows, repeated ones too, stay as they are.
    """
    current = _kinds(F.array_intersect("rules", rule_names(rules)))
    known = ledger.where(F.size("spans") > 0).withColumn("_current", current)
    spans = known.select("blob", F.explode(F.filter("spans", lambda s: F.array_contains("_current", s["kind"]))).alias("_span"))
    by_blob = stored(spans.groupBy("blob").agg(F.sort_array(F.collect_set("_span")).alias("spans")), "secrets")
    none = F.array().cast(SPAN)
    joined = with_blob(versions, text).join(by_blob, "blob", "left")
    return joined.withColumn("spans", F.coalesce("spans", none)).drop("blob")


def updated_ledger(versions: DataFrame, folder: str, text: str = "text", rules: Sequence[Pattern] = RULES) -> DataFrame:
    """Scan what the ledger kept in ``folder`` has not seen, append it there and return the whole ledger.

    The folder may be new. A run that fails leaves the ledger as it was.
    """
    spark = versions.sparkSession
    kept = spark.read.schema(LEDGER).parquet(folder) if is_dir(spark, folder) else None
    scan_unseen(versions, kept, text, rules).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def secret_spans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Counts, hash and list of the secrets in every document, each content scanned once.

    ``ledger`` is the folder in which findings are kept from run to run; a
    fresh one under the checkpoint location is used when none is given.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = updated_ledger(documents, ledger or fresh_folder(spark, "secret-ledger"))
    return span_digest(findings(documents, kept), BASE_KINDS)
