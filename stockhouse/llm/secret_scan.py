"""Scan documents for credentials, using a trigram index to run only the rules that can match each document."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    annotate_documents_sparse,
    text_or_empty,
)
from stockhouse.llm.trigram_index import (
    build_trigram_index,
    find_candidates,
    get_indexed_documents,
)
from stockhouse.llm.trigram_queries import MATCH_ALL, build_trigram_query
from stockhouse.sources.scratch import materialize

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports the leftmost non-overlapping matches whose capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "[0-9a-f][0-9a-f]{15,}"),
)

# Publicly documented key and token formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_(live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer_token", r"(?i)\bbearer +[\w.~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)`` spans in code points, sorted by start and then rule order.

    Pass a stored ``build_trigram_index`` result as ``index`` to scan with new rules without reindexing.
    Rules with no required trigrams run on every text. All rules run on rows with a null id and on
    documents added or changed since indexing. Null or empty texts have no secrets.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    full_scan_rule_ids = [
        rule_id for rule_id, query in queries.items() if query == MATCH_ALL
    ]
    index_queries = {
        rule_id: query
        for rule_id, query in queries.items()
        if rule_id not in full_scan_rule_ids
    }
    if index is None:
        candidates = materialize(
            find_candidates(materialize(build_trigram_index(docs)), index_queries)
        )
    else:
        unindexed_docs = (
            select_keyed_text(docs)
            .select(*DOC_KEY)
            .distinct()
            .join(get_indexed_documents(index), DOC_KEY, "left_anti")
        )
        candidates = materialize(
            find_candidates(index, index_queries).union(
                unindexed_docs.withColumn("satisfied", F.lit(list(index_queries)))
            )
        )

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_batch(texts: pa.Array, rule_ids_per_text: pa.Array) -> pa.Array:
        def find_secrets(text: str, rule_ids: list[int]) -> list[tuple]:
            matches = sorted(
                (start, rule_id, end)
                for rule_id in rule_ids
                for start, end in rules[rule_id].spans(text)
            )
            return [
                (rules[rule_id].kind, start, end) for start, rule_id, end in matches
            ]

        return pa.array(
            [
                find_secrets(text.as_py(), rule_ids)
                for text, rule_ids in zip(texts, rule_ids_per_text.to_pylist())
            ],
            _SPANS_TYPE,
        )

    def build_annotations(candidate: Column) -> dict[str, Column]:
        candidate_rule_ids = F.concat(
            F.lit(full_scan_rule_ids), F.coalesce(candidate.satisfied, F.array())
        )
        rule_ids = F.when(F.isnull("doc_id"), F.lit(list(queries))).otherwise(
            candidate_rule_ids
        )
        return {"secrets": scan_batch(text_or_empty(), rule_ids)}

    return annotate_documents_sparse(docs, candidates, build_annotations)


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret span in the text with ``mask``, merging overlapping spans."""

    def redact_span(acc: Column, secret: Column) -> Column:
        preceding_text = F.substring(
            text, (acc.end + 1).cast("int"), (secret.start - acc.end).cast("int")
        )
        fragment = F.when(
            secret.start >= acc.end, F.concat(preceding_text, F.lit(mask))
        ).otherwise("")
        return F.struct(
            F.concat(acc.text, fragment).alias("text"),
            F.greatest(acc.end, secret.end).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.text, F.substr(text, (acc.end + 1).cast("int")))

    return F.aggregate(
        secrets,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        redact_span,
        append_remainder,
    )
