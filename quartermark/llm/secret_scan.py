"""Incremental secret scanning over every version of every path, using only built-in Spark functions.

Each text is a blob identified by its SHA-256, and each rule is versioned by a hash of its
definition. The ledger records which rule versions each blob was scanned with and their findings. A
run scans only the pairs missing from the ledger, so copies, renames, reverts and unchanged files
are not rescanned, and editing a rule reruns only that rule. The ledger stores offsets, never the
secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermark.llm.rows import nest_columns, unnest_columns, text_or_empty
from quartermark.llm.scratch import (
    Scratch,
    disable_broadcast,
    releasing_shuffles,
    store,
)
from quartermark.llm.spans import between, slice_text
from quartermark.operators.lineage import BROADCAST_ROWS, new_temp_path
from quartermark.sources.schemas import TableSpec
from quartermark.sources.tables import StoredTable

LEDGER_LAYOUT = TableSpec(
    "secret_ledger",
    {
        "blob": "binary",
        "rule_versions": "array<string>",
        "findings": "array<struct<rule_version:string,start:bigint,end:bigint>>",
    },
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost-first and non-overlapping. A match is a finding if its capture ``group``
    has at least ``min_length`` characters; the finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{sha256(definition.encode()).hexdigest()[:12]}"


# Assignments to names such as "password", cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus PEM private keys, JSON web tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)"),
)


def open_ledger(spark: SparkSession, path: str | None = None) -> StoredTable:
    """Open the ledger at a path accessible to all executors, or a new one in shared storage."""
    return StoredTable(
        spark, path or new_temp_path(spark, "secret-ledger"), LEDGER_LAYOUT
    )


def update_ledger(
    file_versions: DataFrame, ledger: StoredTable, rules: Sequence[SecretRule] = RULES
) -> int:
    """Scan (blob, rule version) pairs missing from the ledger and return the number of blobs scanned.

    Scanned pairs and their findings are committed together, so a failed run is safe to retry.
    """
    texts = file_versions.select(
        _blob_hash().alias("blob"), text_or_empty().alias("text")
    )
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    scanned = (
        ledger.read()
        .groupBy("blob")
        .agg(_collect_flattened("rule_versions").alias("seen"))
    )
    missing_versions = F.array_except(
        rule_versions, F.coalesce("seen", F.array())
    ).alias("rule_versions")
    blobs = (
        texts.select("blob")
        .distinct()
        .join(scanned, "blob", "left")
        .select("blob", missing_versions)
    )
    with Scratch(ledger.spark, "unscanned") as scratch, releasing_shuffles(
        ledger.spark
    ):
        pending = scratch.store(blobs.where(F.size("rule_versions") > 0))
        n_pending = pending.count()
        # When few blobs are pending, filter with a broadcast semi-join before shuffling any text.
        if ledger.exists and n_pending <= BROADCAST_ROWS:
            texts = texts.join(F.broadcast(pending.select("blob")), "blob", "left_semi")
        if n_pending:
            ledger.append(
                _scan_blobs(texts.dropDuplicates(["blob"]).join(pending, "blob"), rules)
            )
    return n_pending


def find_secrets(
    file_versions: DataFrame,
    ledger: StoredTable | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and add ``findings`` to every row of ``file_versions``.

    Each row is one version of a path and has a ``text`` column. Other columns pass through
    unchanged, except that an existing ``findings`` column is replaced. A finding has a ``kind``,
    and a ``start`` and exclusive ``end`` in code points. Findings are sorted by start, with ties
    broken by the order of ``rules``.

    Texts are scanned in full, and null text is treated as empty. Duplicate rows all get the
    findings of their blob. Empty input leaves the ledger unchanged.
    """
    ledger = ledger or open_ledger(file_versions.sparkSession)
    update_ledger(file_versions, ledger, rules)
    findings = store(_current_findings(ledger, rules), "findings")
    joined = nest_columns(file_versions, blob=_blob_hash()).join(
        disable_broadcast(findings), "blob", "left"
    )
    return unnest_columns(joined, findings=F.coalesce("findings", F.array()))


def redact_secrets(
    file_versions: DataFrame,
    ledger: StoredTable | None = None,
    rules: Sequence[SecretRule] = RULES,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace the ``find_secrets`` findings in ``text`` with ``replacement``.

    Overlapping or adjacent findings are replaced as one. Null text stays null.
    """
    scanned = find_secrets(
        nest_columns(file_versions, text=F.col("text")), ledger, rules
    )
    text, findings = F.col("text"), F.col("findings")
    redacted = F.array_join(
        slice_text(text, between(findings, F.length(text))), replacement
    )
    return unnest_columns(
        scanned, text=F.when(F.size(findings) > 0, redacted).otherwise(text)
    )


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _collect_flattened(column: str) -> Column:
    return F.flatten(F.collect_list(column))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan (blob, text, rule_versions) into ledger rows, deriving offsets from cumulative lengths."""
    matches = F.flatten(
        F.array_compact(F.array(*map(_match_lengths, dict.fromkeys(rules))))
    )
    match_window = Window.partitionBy("blob", "rule_version").orderBy("place")
    with_offsets = blobs.select(
        "blob", "rule_versions", F.inline_outer(matches)
    ).withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    findings = F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    return with_offsets.groupBy("blob", "rule_versions").agg(findings)


def _match_lengths(rule: SecretRule) -> Column:
    """Return the length of each match and of the gap before it.

    The result is null if the rule is not pending for the blob or does not match.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("judged"),
    )

    def measure_match(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("place"),
            F.length(part.gap).alias("gap"),
            F.length(part.whole).alias("length"),
            (F.length(part.judged) >= rule.min_length).alias("counts"),
        )

    should_extract = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.when(should_extract, F.transform(parts, measure_match))


def _current_findings(ledger: StoredTable, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's findings for the given rule versions, ignoring all other versions."""
    rule_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    findings = ledger.read().select("blob", F.inline("findings"))
    findings = findings.withColumn(
        "rule", F.array_position(rule_versions, F.col("rule_version")).cast("int")
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
        lambda finding: F.struct(
            F.get(kinds, finding.rule - 1).alias("kind"),
            finding.start.alias("start"),
            finding.end.alias("end"),
        ),
    )
    return (
        findings.where(F.col("rule") > 0)
        .groupBy("blob")
        .agg(sorted_findings.alias("findings"))
    )
