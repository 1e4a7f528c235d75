"""Learn a lexicon and calibrate the toxicity model from labelled documents in any language."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglode.llm.common.batches import changes, split_batches
from loglode.llm.common.documents import doc_id, text
from loglode.llm.toxicity.lexicon import Lexicon, Term, normalize_words
from loglode.llm.toxicity.scoring import BATCH_BYTES, ToxicityModel, logistic
from loglode.llm.toxicity.stems import count_stem_forms, find_unexplained_forms
from loglode.operators.core.batches import as_list_array, as_matrix
from loglode.operators.core.joins import lookup
from loglode.operators.core.workspace import Workspace

_CONFIDENT_WEIGHT = 0.5
_CONTEXT_FACTORS = ("quoted", "reported", "addressed")
_FINITE_DIFFERENCE_STEP = 1e-5


@dataclass(frozen=True)
class TrainingSettings:
    """Thresholds for selecting words and stems from a hash-based sample of up to ``max_examples`` labelled documents.

    A word becomes a term if the log-likelihood ratio of its association with toxicity is at least ``least_evidence``,
    and if it contributes on average at least ``least_share`` of that evidence in its toxic documents. The share
    separates abuse from words that merely co-occur with it, such as those of a heavily duplicated toxic document.
    The lexicon size is bounded by the sample's vocabulary.

    A stem must meet the same thresholds, with ``least_forms`` distinct words across at least two toxic documents. Stems
    cover inflections and compounds missing from the training data, which are the majority in a low-resource language.
    """

    max_examples: int = 20_000
    least_evidence: float = 4.0
    least_share: float = 0.03
    least_forms: int = 3


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: ToxicityModel = ToxicityModel(),
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Extend and calibrate the ``prior`` model using documents with 0/1 ``labels`` (``doc_id``, ``toxic``).

    Null labels and null ids are ignored. Identical texts are deduplicated and count as toxic if any copy is labelled
    toxic. If either class has no examples, the prior is returned unchanged.
    """
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        examples = workspace.store(
            _sample_examples(docs, labels, settings.max_examples)
        )
        toxic_share = examples.agg(F.avg("toxic")).first()[0]
        if toxic_share in (None, 0, 1):
            return prior
        class_counts = F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias(
            "clean"
        )
        vocabulary = workspace.store(
            _distinct_words(examples).groupBy("word").agg(*class_counts)
        )
        occurrences = workspace.store(
            _distinct_words(examples.where("toxic = 1")).drop("toxic")
        )
        learned_terms = _select_discriminative_terms(
            occurrences, vocabulary.withColumn("chance", F.lit(toxic_share)), settings
        )
        terms = _merge_prior_terms(
            learned_terms, prior.lexicon, vocabulary, toxic_share
        )

        forms = workspace.store(
            find_unexplained_forms(
                occurrences, [term.word for term in _filter_confident_terms(terms)]
            )
        )
        stem_occurrences = forms.selectExpr("example", "stem AS word").distinct()
        stem_counts = count_stem_forms(
            forms, vocabulary, toxic_share, settings.least_forms
        ).withColumnRenamed("stem", "word")
        # Drop low-confidence stems: a stem matches so many words that even a small weight would accumulate.
        terms += _filter_confident_terms(
            _select_discriminative_terms(stem_occurrences, stem_counts, settings)
        )

        return _calibrate(
            replace(prior, lexicon=_build_lexicon(terms, vocabulary, prior.lexicon)),
            examples,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select(doc_id(), text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_df = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return deduplicated_df.withColumn("example", F.xxhash64("text"))


def _distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per ``example`` and distinct candidate ``word``."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES // 2):
            words = normalize_words(batch["text"])
            codes, unique_words = words.encoded()
            packed_pairs = np.sort(
                np.repeat(np.arange(batch.num_rows), np.diff(words.bounds)) << 32
                | codes
            )
            packed_pairs = packed_pairs[changes(packed_pairs)]
            rows = batch.select(["example", "toxic"]).take(packed_pairs >> 32)
            yield rows.append_column(
                "word",
                unique_words.cast(pa.string()).take(packed_pairs.astype(np.uint32)),
            )

    return examples.mapInArrow(tokenize_batches, "example long, toxic int, word string")


def _select_discriminative_terms(
    occurrences: DataFrame, counts: DataFrame, settings: TrainingSettings
) -> list[Term]:
    """Select words or stems that predict toxicity, given their ``occurrences`` in toxic documents and ``counts``."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = F.col("chance")
    precision = toxic / (toxic + clean)
    clean_llr = F.zeroifnull(clean * F.log(F.try_divide(1 - precision, 1 - base_rate)))
    llr = toxic * F.log(precision / base_rate) + clean_llr
    candidates = counts.where(
        (precision > base_rate) & (llr >= settings.least_evidence)
    )
    llr_share = llr / F.sum(llr).over(Window.partitionBy("example"))
    selected_df = (
        lookup(occurrences, candidates, "word")
        .withColumn("share", llr_share)
        .groupBy("word", "toxic", "clean", "chance", llr.alias("evidence"))
        .agg(F.avg("share").alias("share"))
        .where(F.round("share", 9) >= settings.least_share)
    )
    terms = []
    for row in sorted(selected_df.collect()):
        # Multiple comparisons: among thousands of words, some reach the threshold by chance, but very few double it.
        confidence = 1 / (1 + math.exp(2 * settings.least_evidence - row.evidence))
        terms.append(
            Term(
                row.word,
                confidence * _excess_toxic_share(row.toxic, row.clean, row.chance),
            )
        )
    return terms


def _filter_confident_terms(terms: list[Term]) -> list[Term]:
    return [term for term in terms if term.weight >= _CONFIDENT_WEIGHT]


def _excess_toxic_share(
    toxic_count: float, clean_count: float, base_rate: float
) -> float:
    """Return the chance-corrected fraction of a term's occurrences that are toxic."""
    return max(
        0.0, (toxic_count / (toxic_count + clean_count) - base_rate) / (1 - base_rate)
    )


def _merge_prior_terms(
    learned_terms: list[Term], prior: Lexicon, vocabulary: DataFrame, toxic_share: float
) -> list[Term]:
    """Add the prior's terms to the learned terms, updating their weights from the observed counts."""
    terms_by_word = {term.word: term for term in learned_terms}
    counts_by_word = {
        row.word: row
        for row in vocabulary.where(
            F.col("word").isin([term.word for term in prior.terms])
        ).collect()
    }
    for term in prior.terms:
        row = counts_by_word.get(term.word)
        weight = (
            _excess_toxic_share(
                row.toxic + term.weight, row.clean + 1 - term.weight, toxic_share
            )
            if row
            else term.weight
        )
        terms_by_word[term.word] = term._replace(weight=weight)
    return list(terms_by_word.values())


def _build_lexicon(terms: list[Term], vocabulary: DataFrame, prior: Lexicon) -> Lexicon:
    """Allowlist clean words that fuzzy-match a term, and down-weight misspellings of terms with many such matches.

    False matches that occur in only one clean document estimate the rate of unseen ones (Good-Turing estimation).
    """
    unfiltered_lexicon = Lexicon(tuple(terms), frozenset())

    def find_fuzzy_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, term_idx, _ = unfiltered_lexicon.near_matches(batch["word"])
            yield batch.take(word_idx).append_column("term", pa.array(term_idx))

    term_words = [term.word for term in terms]
    clean_words = vocabulary.where(
        (F.col("clean") >= F.col("toxic")) & ~F.col("word").isin(term_words)
    ).select("word", "clean")
    matches_df = clean_words.mapInArrow(
        find_fuzzy_matches, "word string, clean long, term long"
    )
    false_matches = (
        matches_df.groupBy("word", "clean")
        .agg(F.collect_list("term").alias("terms"))
        .collect()
    )
    singleton_counts = np.bincount(
        [term_idx for row in false_matches if row.clean == 1 for term_idx in row.terms],
        minlength=len(terms),
    )
    adjusted_terms = (
        term._replace(per_edit=term.per_edit * 2 / (2 + int(count)))
        for term, count in zip(terms, singleton_counts)
    )
    return Lexicon(
        tuple(adjusted_terms),
        prior.ordinary.difference(term_words).union(row.word for row in false_matches),
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Jointly fit the coefficients and context factors by Fisher scoring, regularized toward their current values.

    A factor is unchanged if its context type never occurs in the examples. Identical feature vectors are aggregated
    in Spark before being collected.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        weight_sums, n_words, _ = model.evidence(texts)
        return as_list_array(
            np.column_stack([weight_sums.round(3), n_words * weight_sums.any(axis=1)])
        )

    feature_counts = examples.groupBy(extract_features("text").alias("evidence")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("rows")
    )
    table = feature_counts.toArrow()
    table = table.take(np.lexsort(as_matrix(table["evidence"]).T))
    features = as_matrix(table["evidence"])
    toxic_counts = table["toxic"].to_numpy()
    row_counts = table["rows"].to_numpy()

    def build_model(params: np.ndarray) -> ToxicityModel:
        context = replace(
            model.context, **dict(zip(_CONTEXT_FACTORS, np.exp(params[3:]).tolist()))
        )
        return replace(model, coefficients=tuple(params[:3].tolist()), context=context)

    def predict_log_odds(params: np.ndarray) -> np.ndarray:
        return build_model(params).log_odds(features[:, :-1], features[:, -1])

    factors = np.maximum(
        [getattr(model.context, name) for name in _CONTEXT_FACTORS],
        _FINITE_DIFFERENCE_STEP,
    )
    prior_params = params = np.concatenate([model.coefficients, np.log(factors)])
    deltas = _FINITE_DIFFERENCE_STEP * np.eye(len(prior_params))
    for _ in range(100):
        probs = logistic(predict_log_odds(params))
        jacobian = np.stack(
            [
                predict_log_odds(params + delta) - predict_log_odds(params - delta)
                for delta in deltas
            ]
        ) / (2 * _FINITE_DIFFERENCE_STEP)
        gradient = jacobian @ (toxic_counts - row_counts * probs) - (
            params - prior_params
        )
        step = np.linalg.solve(
            jacobian * (row_counts * probs * (1 - probs)) @ jacobian.T
            + np.eye(len(prior_params)),
            gradient,
        )
        params = params + step / max(2.0, np.abs(step).max())
    return build_model(params)
