"""Score documents for toxicity after deobfuscating their text.

The *terms* of a restored text are its words and their stems. A term that recurs in the text yields
additional terms, since some words are only toxic when used often. The score is a noisy-OR: each
term has a strength, the probability that it alone makes a text toxic. An explicit insult therefore
counts as much in a long text as in a short one, and harmless words do not accumulate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.llm.batches import (
    Batches,
    is_between,
    map_batches,
    map_blocks,
    to_bytes_and_offsets,
    span_hashes,
    find_true_spans,
    iter_text_blocks,
)
from stockhouse.llm.deobfuscation import Decoder, LanguageModel, fit_language_model
from stockhouse.llm.documents import (
    DOC_KEY,
    select_keyed_text,
    text_or_empty,
    unique_column_name,
)
from stockhouse.llm.parity_sketch import shingle_sets
from stockhouse.operators.joins import lookup_join
from stockhouse.session import add_package_to_worker_path
from stockhouse.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 0.3

_STEM_BYTES = range(4, 9)
# Recurrence degrees as (min occurrences, max words per occurrence). The low bits of a term's hash store its degree.
_RECURRENCES = ((2, 250), (3, 80), (4, 25))
_DEGREE = 0b11
_FAMILY_SHINGLE_WORDS = 3
_FITTING_STEPS = 40
# Terms whose posterior probability is at or below this threshold get zero strength.
_MIN_BELIEF = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. Only labelled rows are capped: all their terms count, and spelling is fit on all texts."""

    # Above this many labelled documents, sample about this many by id hash. The sampled labels are broadcast.
    max_labels: int = 500_000
    # Maximum number of sampled toxic documents used as examples for attributing toxicity to terms.
    max_examples: int = 20_000
    # Prior log odds against a term being toxic, which its evidence must overcome. Recurring terms get a
    # lower value because there are far fewer of them, so fewer can look toxic by chance.
    scepticism: float = 9.0
    scepticism_if_recurring: float = 4.0
    # Explaining-away weight of the other terms in a document. At 1, co-occurring insults would suppress each other.
    rivalry: float = 0.12
    # Drop a term if a single more reliable term is in this fraction of its toxic documents, e.g. a word and its stem.
    shadowing: float = 0.9


@dataclass(frozen=True)
class ToxicityModel:
    """The language model, term hashes with their strengths, and the background score for texts with no known term."""

    language: LanguageModel
    terms: np.ndarray
    strengths: np.ndarray
    background: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the language model on all texts, and term strengths on those in ``labels (doc_id, toxic)``.

    Null labels are ignored, and conflicting labels resolve to toxic. Duplicate rows and copies with
    the same label add no evidence. If there are no toxic documents, the model scores everything 0.
    """
    language_model = fit_language_model(docs)
    sampled_labels = materialize(_sample_labels(docs, labels, config.max_labels))
    deduped_labels, metrics = materialize_with_metrics(
        _deduplicate_by_family(_join_labelled_text(docs, sampled_labels)),
        all=F.count("*"),
        toxic=F.count_if("toxic"),
    )
    if not metrics["toxic"]:
        return ToxicityModel(language_model, np.zeros(0, np.int64), np.zeros(0), 0.0)

    base_rate = metrics["toxic"] / (metrics["all"] + 1)
    toxic_sample = materialize(
        deduped_labels.filter("toxic")
        .orderBy(F.xxhash64(*DOC_KEY))
        .limit(config.max_examples)
    )
    example_terms = materialize(
        _extract_example_terms(_join_labelled_text(docs, toxic_sample), language_model)
    )
    candidates = materialize(
        _select_candidate_terms(
            example_terms,
            _count_terms(_join_labelled_text(docs, deduped_labels), language_model),
            base_rate,
            config,
        )
    )
    examples = (
        lookup_join(example_terms, candidates.select("term"), ["term"], "left_semi")
        .groupBy("example")
        .agg(F.collect_list("term"))
    )

    terms = candidates.toArrow().sort_by("term")
    examples = examples.toArrow().sort_by("example").column(1)
    strengths, unexplained_count = _fit_strengths(examples, terms, base_rate, config)
    example_count = min(metrics["toxic"], config.max_examples)
    background = (
        base_rate * (unexplained_count + example_count - len(examples)) / example_count
    )
    return ToxicityModel(
        language_model,
        terms["term"].to_numpy()[strengths > 0],
        strengths[strengths > 0],
        background,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_restored_text: bool = False
) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the text, and optionally the ``restored_text``.

    Null or empty texts get the model's background score. Requires neither a shuffle nor an id column.
    """
    add_package_to_worker_path(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, restored_text: string>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(broadcast_model.value.language)
        for block in iter_text_blocks(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            restored = decoder.restore(block["text"])
            output_text = (
                restored if with_restored_text else pa.nulls(len(block), pa.string())
            )
            yield pa.record_batch(
                {
                    "score": _compute_scores(restored, broadcast_model.value),
                    "restored_text": output_text,
                }
            ).to_struct_array()

    result_column = unique_column_name(docs, "assessment")
    output_columns = ["score", "restored_text"] if with_restored_text else ["score"]
    scored = docs.withColumn(result_column, score_batches(text_or_empty()))
    return scored.withColumns(
        {name: F.col(result_column)[name] for name in output_columns}
    ).drop(result_column)


def _sample_labels(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Return one label per labelled document, downsampled to about ``max_labels`` if there are more."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels, metrics = materialize_with_metrics(
        matched_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        all=F.count("*"),
    )
    return doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(metrics["all"], 1))) < max_labels
    )


def _join_labelled_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join a bounded label sample to each document's ``DOC_KEY`` and ``text``, broadcasting it to avoid a shuffle."""
    return select_keyed_text(docs).join(
        F.broadcast(labels), [name for name in DOC_KEY if name in labels.columns]
    )


def _deduplicate_by_family(labelled_docs: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY`` of one document per family and ``toxic`` label, with its row count as ``rows``.

    A family is a group of documents with the same minimum shingle hash: exact duplicates and most near-duplicates.
    """

    def assign_families(block: pa.RecordBatch) -> pa.RecordBatch:
        min_hashes = np.array(
            [
                shingles[:1].sum()
                for shingles in shingle_sets(block["text"], _FAMILY_SHINGLE_WORDS)
            ]
        )
        return block.select([*DOC_KEY, "toxic"]).append_column(
            "family", pa.array(min_hashes.view(np.int64))
        )

    members = map_blocks(
        labelled_docs,
        assign_families,
        "doc_id long, text_hash long, toxic boolean, family long",
    )
    row_counts = members.groupBy(*members.columns).agg(F.count("*").alias("rows"))
    return (
        row_counts.groupBy("family", "toxic")
        .agg(F.min(F.struct(*DOC_KEY, "rows")).alias("first"))
        .select("first.*", "toxic")
    )


def _compute_scores(restored: pa.Array, model: ToxicityModel) -> np.ndarray:
    rows, term_indices = _match_known_terms(restored, model.terms)
    log_prob_clean = np.bincount(
        rows, np.log1p(-model.strengths[term_indices]), len(restored)
    )
    return 1 - (1 - model.background) * np.exp(log_prob_clean)


def _extract_terms(
    restored: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, term hash) pairs, optionally prefiltered to a superset of ``vocabulary``."""
    data, offsets = to_bytes_and_offsets(restored)
    starts, ends = find_true_spans(is_between(data, "a", "z") | (data >= 0x80), offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    stemmable = [np.flatnonzero(ends - starts > size) for size in _STEM_BYTES]
    stems = (
        ~span_hashes(data, starts[words], starts[words] + size)
        for words, size in zip(stemmable, _STEM_BYTES)
    )
    hashes = (
        np.concatenate([span_hashes(data, starts, ends), *stems]).view(np.int64)
        & ~_DEGREE
    )
    word_rows = np.repeat(np.arange(len(restored)), word_counts)
    rows = np.concatenate([word_rows, *(word_rows[words] for words in stemmable)])
    if vocabulary is not None:
        matches = pc.indices_nonzero(
            pc.is_in(hashes, pa.array(vocabulary & ~_DEGREE))
        ).to_numpy()
        hashes, rows = hashes[matches], rows[matches]

    encoded = pa.array(hashes).dictionary_encode()
    pairs, counts = np.unique(
        rows << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rows, terms = pairs >> 32, encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF]
    degree_masks = [
        (counts >= min_count) & (counts * max_words >= word_counts[rows])
        for min_count, max_words in _RECURRENCES
    ]
    recurring = (
        terms[mask] | degree for degree, mask in enumerate(degree_masks, start=1)
    )
    return np.concatenate(
        [rows, *(rows[mask] for mask in degree_masks)]
    ), np.concatenate([terms, *recurring])


def _match_known_terms(
    restored: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, vocabulary index) pairs for the known terms in each text."""
    rows, terms = _extract_terms(restored, vocabulary)
    term_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return np.divmod(np.sort((rows << 32 | term_indices)[term_indices >= 0]), 2**32)


def _count_terms(labelled_docs: DataFrame, language_model: LanguageModel) -> DataFrame:
    """Return the document frequency of each ``term`` among ``toxic`` and ``all`` labelled documents."""
    broadcast_model = labelled_docs.sparkSession.sparkContext.broadcast(language_model)

    def count_batch_terms(batches: Batches) -> Batches:
        decoder = Decoder(broadcast_model.value)
        for block in iter_text_blocks(batches):
            rows, terms = _extract_terms(decoder.restore(block["text"]))
            encoded, is_toxic = (
                pa.array(terms).dictionary_encode(),
                block["toxic"].to_numpy(zero_copy_only=False)[rows],
            )
            row_weights = 1 / block["rows"].to_numpy()[rows]
            toxic_counts, total_counts = (
                np.bincount(encoded.indices.to_numpy(), weights).astype(float)
                for weights in (row_weights * is_toxic, row_weights)
            )
            yield pa.record_batch(
                {"term": encoded.dictionary, "toxic": toxic_counts, "all": total_counts}
            )

    partial_counts = map_batches(
        labelled_docs, count_batch_terms, "term long, toxic double, all double"
    )
    return partial_counts.groupBy("term").agg(
        *(F.rint(F.sum(name)).alias(name) for name in ("toxic", "all"))
    )


def _extract_example_terms(
    toxic_docs: DataFrame, language_model: LanguageModel
) -> DataFrame:
    """Return the distinct ``(example, term)`` pairs in the toxic documents."""
    broadcast_model = toxic_docs.sparkSession.sparkContext.broadcast(language_model)

    def extract_batch_terms(batches: Batches) -> Batches:
        decoder = Decoder(broadcast_model.value)
        for block in iter_text_blocks(batches):
            rows, terms = _extract_terms(decoder.restore(block["text"]))
            yield pa.record_batch(
                {"example": block["example"].take(rows), "term": terms}
            )

    return map_batches(
        toxic_docs.select(F.xxhash64(*DOC_KEY).alias("example"), "text").distinct(),
        extract_batch_terms,
        "example long, term long",
    )


def _select_candidate_terms(
    example_terms: DataFrame,
    term_counts: DataFrame,
    base_rate: float,
    config: TrainingConfig,
) -> DataFrame:
    """Return each candidate ``term`` with its toxic document rate as ``share`` and the log odds against it as ``loss``.

    Loss comes from the clean documents containing a term, so only their count is needed. Gain is highest when no other
    term explains its examples. Terms are pruned only if even that upper bound would leave them with zero strength.
    """
    toxic_count = F.col("toxic")
    total_count = F.col("all")
    example_count = F.col("count")
    toxic_rate = toxic_count / (total_count + 1)
    prior_penalty = F.when(
        F.col("term").bitwiseAND(_DEGREE) > 0, config.scepticism_if_recurring
    ).otherwise(config.scepticism)
    loss = (
        prior_penalty
        - (total_count - toxic_count)
        * F.log1p(-toxic_rate)
        * example_count
        / toxic_count
    )
    max_gain = example_count * F.log1p(toxic_rate * (1 - base_rate) / base_rate)
    terms = term_counts.filter(toxic_count > 1).join(
        example_terms.groupBy("term").count(), "term"
    )
    candidates = terms.filter(
        max_gain - loss > float(np.log(_MIN_BELIEF / (1 - _MIN_BELIEF)))
    )
    return candidates.filter(toxic_count > total_count * base_rate).select(
        "term", toxic_rate.alias("share"), loss.alias("loss")
    )


def _fit_strengths(
    examples: pa.ChunkedArray,
    candidates: pa.Table,
    base_rate: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return each candidate's strength and the expected number of unexplained examples (lists of terms).

    Strength is a term's toxic rate times the posterior probability that the rate is not due to chance. Posteriors
    are fitted jointly by mean-field updates, in which a term gains from the examples other terms leave unexplained.
    """
    example_indices = pc.list_parent_indices(examples).to_numpy()
    term_indices = np.searchsorted(
        candidates["term"].to_numpy(), pc.list_flatten(examples).to_numpy()
    )
    term_indices = term_indices[np.lexsort([term_indices, example_indices])]
    toxic_rate = candidates["share"].to_numpy()
    loss = candidates["loss"].to_numpy()
    posterior = np.zeros(len(candidates))
    for _ in range(_FITTING_STEPS):
        term_log_prob = np.log1p(-posterior * toxic_rate)[term_indices]
        log_prob_clean = np.bincount(example_indices, term_log_prob, len(examples))
        prob_unexplained = (1 - base_rate) * np.exp(
            config.rivalry * (log_prob_clean[example_indices] - term_log_prob)
        )
        gain = np.bincount(
            term_indices,
            np.log1p(
                prob_unexplained * toxic_rate[term_indices] / (1 - prob_unexplained)
            ),
            len(toxic_rate),
        )
        posterior += 0.3 * ((1 + np.tanh((gain - loss) / 2)) / 2 - posterior)
    strengths = np.where(posterior > _MIN_BELIEF, posterior * toxic_rate, 0)
    is_active = strengths[term_indices] > 0
    strengths[
        _find_confounded_terms(
            example_indices[is_active],
            term_indices[is_active],
            toxic_rate,
            config.shadowing,
        )
    ] = 0
    return strengths, float(np.exp(log_prob_clean).sum())


def _find_confounded_terms(
    example_indices: np.ndarray,
    term_indices: np.ndarray,
    reliability: np.ndarray,
    min_overlap: float,
) -> list[int]:
    """Return terms that co-occur with a single more reliable term in at least ``min_overlap`` of their examples."""
    terms_by_example = pa.ListArray.from_arrays(
        np.searchsorted(
            example_indices, np.arange(example_indices.max(initial=-1) + 2)
        ),
        term_indices,
    )
    examples_by_term = (
        pa.table({"term": term_indices, "example": example_indices})
        .group_by("term")
        .aggregate([("example", "list")])
    )

    def is_confounded(term: int, examples: pa.Array) -> bool:
        cooccurring = terms_by_example.take(examples).flatten().to_numpy()
        more_reliable = cooccurring[reliability[cooccurring] > reliability[term]]
        return np.bincount(more_reliable).max(initial=0) >= min_overlap * len(examples)

    term_examples = zip(
        examples_by_term["term"].to_pylist(), examples_by_term["example_list"]
    )
    return [
        term for term, examples in term_examples if is_confounded(term, examples.values)
    ]
