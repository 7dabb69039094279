"""Incrementally scan all file versions for credentials, deduplicating by content.

Blobs are content-addressed by SHA-256. A persistent ledger records each scanned (blob, rule version)
pair and its findings. A run scans only the pairs missing from the ledger, then joins the findings
back to all paths. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    expr,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    rlike,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from galewire.llm.frames import wrap_row, read_table, sanitize_text, unwrap_row
from galewire.operators.sizing import checkpoint, measure
from galewire.operators.skew import broadcast_or_salted_join, sample_rows
from galewire.session import new_working_folder
from galewire.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex whose capture ``group`` must have at least ``min_length`` characters.

    Matches are leftmost and non-overlapping, and a finding spans the whole match. The pattern must not
    match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> int:
        """A content hash of the rule, so any edit triggers a rescan with that rule."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Assignments to credential-like names, cloud access key ids, and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, JSON web tokens, tokens with well-known prefixes, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("prefixed", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)

_LEDGER_SCHEMA = "blob binary, rule bigint, start bigint, end bigint"


def _find_matches(rule: Rule) -> Column:
    """Find matches in ``text``, each with its ``gap`` from the previous one, ``size``, and ``passes`` length check."""
    pattern = lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: length(part))

    matches = arrays_zip(
        get_lengths(split("text", pattern)).alias("gap"),
        get_lengths(regexp_extract_all("text", pattern, 0)).alias("size"),
        transform(
            regexp_extract_all("text", pattern, rule.group),
            lambda value: length(value) >= rule.min_length,
        ).alias("passes"),
    )
    return when(
        array_contains("pending", rule.version) & rlike("text", pattern), matches
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each blob's ``pending`` rules to its ``text``, returning a row per finding and a scan marker per rule."""
    results = (
        struct(lit(rule.version).alias("rule"), _find_matches(rule).alias("matches"))
        for rule in rules
    )
    scanned = blobs.select("blob", "pending", inline(array(*results))).filter(
        "array_contains(pending, rule)"
    )
    # The text after the last match also produces a row. Its size is null, and it serves as the scan marker.
    matches = scanned.select(
        "blob", "rule", posexplode_outer("matches").alias("place", "match")
    )
    end = F.sum(expr("match.gap + match.size")).over(
        Window.partitionBy("blob", "rule").orderBy("place")
    )
    entries = matches.withColumn("end", when(col("match.passes"), end)).filter(
        "match.passes IS NOT FALSE"
    )
    return entries.selectExpr("blob", "rule", "end - match.size AS start", "end")


class SecretLedger:
    """Scan results persisted in a folder across runs. Stores offsets, never the secret values.

    Each run appends in a single atomic commit, so a failed run leaves no partial results.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self.table = VersionedTable(spark, folder, _LEDGER_SCHEMA)
        self.rules = list(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self.rules]

    def _entries(self) -> DataFrame:
        return self.table.read().filter(col("rule").isin(self._versions))

    def _catch_up(self, contents: DataFrame, blob_hashes: DataFrame) -> None:
        scanned = (
            self._entries()
            .filter("start IS NULL")
            .groupBy("blob")
            .agg(collect_set("rule").alias("done"))
        )
        pending_rules = array_except(
            lit(self._versions), coalesce("done", array())
        ).alias("pending")
        pending = (
            blob_hashes.distinct()
            .join(scanned, "blob", "left")
            .select("blob", pending_rules)
            .filter("size(pending) > 0")
        )
        pending = measure(pending)
        if not pending.rows:
            return
        if pending.fits_broadcast:
            contents = contents.join(
                broadcast(pending.frame.select("blob")), "blob", "semi"
            )
        blobs = contents.dropDuplicates(["blob"]).join(
            pending.frame.hint("merge"), "blob"
        )
        self.table.append(self.table.next_version(), _scan(blobs, self.rules))

    def _findings(self) -> DataFrame:
        """Return a ``secrets`` array for each blob with findings. The array size is bounded by the blob's length."""
        rule_index = (
            array_position(lit(self._versions), col("rule")).cast("int").alias("listed")
        )
        kinds = lit([rule.kind for rule in self.rules])
        secrets = transform(
            sort_array(collect_set(struct("start", rule_index, "end"))),
            lambda span: struct(
                element_at(kinds, span.listed).alias("kind"), span.start, span.end
            ),
        )
        return (
            self._entries()
            .filter("start IS NOT NULL")
            .groupBy("blob")
            .agg(secrets.alias("secrets"))
        )

    def scan(
        self, file_versions: DataFrame, path_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan ``text`` and add a ``secrets`` column of findings, each with ``kind``, ``start`` and ``end``.

        Offsets are 0-based code points, and the end is exclusive. Findings are sorted by start, then by
        rule order. ``path_cols`` identify a version's location and are used only to salt the join for
        frequent blobs; they may be null or non-unique. Null text is treated as empty. All rows are
        returned. An existing ``secrets`` column is overwritten, and other columns are preserved.
        """
        blob_hash = unhex(sha2(sanitize_text("text"), 256)).alias("blob")
        blob_hashes = checkpoint(file_versions.select(blob_hash))
        self._catch_up(
            file_versions.select(blob_hash, sanitize_text("text").alias("text")),
            blob_hashes,
        )
        rows = wrap_row(file_versions, blob_hash, xxhash64(*path_cols).alias("path"))
        joined = broadcast_or_salted_join(
            rows, self._findings(), "blob", "left", left_sample=sample_rows(blob_hashes)
        )
        return unwrap_row(joined, secrets=coalesce("secrets", array()))


def redacted(
    text_col: str = "text", secrets_col: str = "secrets", mask: str = "[REDACTED]"
) -> Column:
    """Replace each contiguous range covered by secrets with ``mask``. Text without secrets is unchanged."""
    # With starts and ends sorted independently, the range from each end to the next start is outside all spans.
    starts = array_append(sort_array(col(secrets_col).start), length(text_col) + 1)
    ends = array_prepend(sort_array(col(secrets_col).end), lit(0).cast("long"))
    candidate_gaps = arrays_zip(ends.alias("first"), starts.alias("last"))
    gaps = F.filter(
        candidate_gaps, lambda gap, index: (index == 0) | (gap.first < gap.last)
    )

    def extract_unredacted_parts(utf32_text: Column) -> Column:
        """Slice the gaps from UTF-32 text, whose fixed width allows random access without scanning from the start."""
        byte_order_mark = lit("\ufeff".encode("utf-32-be"))
        parts = transform(
            gaps,
            lambda gap: substring(
                utf32_text, 4 * gap.first + 1, 4 * (gap.last - gap.first)
            ),
        )
        return transform(
            parts, lambda part: decode(concat(byte_order_mark, part), "UTF-32")
        )

    parts = transform(
        array(encode(sanitize_text(text_col), "UTF-32")), extract_unredacted_parts
    )[0]
    return when(size(secrets_col) > 0, array_join(parts, mask)).otherwise(col(text_col))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings."""
    ledger = SecretLedger(spark, new_working_folder(spark, "secret_ledger"))
    scanned = ledger.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )
