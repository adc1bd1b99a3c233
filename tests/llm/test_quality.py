import re
from collections import Counter
from itertools import combinations
from math import log, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens.llm import factorization, queries
from rentlens.llm.factorization import FactorizationMachine, SparseRows
from rentlens.llm.pretokens import character_classes
from rentlens.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    load_model,
    score_quality,
)
from rentlens.llm.quality_features import N_DENSE, describe
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import read_table_rows


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    # Synthetic texts of varying length; every other one is made low quality with all caps and "!!".
    texts = [generate_text(i, 20 + 7 * i) for i in range(80)]
    texts[1::2] = [text.upper().replace(" ", "!! ") for text in texts[1::2]]
    labels = [
        *((i, 1 - i % 2) for i in range(80)),
        (0, 1),
        (None, 0),
        (90, None),
        (999, 0),
    ]
    docs = create_corpus_df(
        spark, [*enumerate(texts), (2, texts[2]), (90, None), (None, "x")]
    )
    docs = add_conflicting_columns(docs, "label", "tags", "row")
    return fit_quality_model(docs, create_labels_df(spark, labels), steps=100)


def test_linear_time_scores_match_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(rng.normal(size=9), rng.normal(size=(9, 3)))
    features = rng.permutation(9)[:6]
    x = rng.normal(size=6) / 2
    v = fm.factors[features]
    interactions = sum(v[i] @ v[j] * x[i] * x[j] for i, j in combinations(range(6), 2))
    expected = 1 / (1 + np.exp(-fm.weights[features] @ x - interactions))
    scores = fm.probabilities(SparseRows(features, x, np.array([0, 0, 6])))
    assert scores == pytest.approx([0.5, expected])


def test_learns_nonlinear_feature_interaction():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    fm = factorization.fit(rows, labels, n_features=4, rank=4, steps=200)
    assert fm.probabilities(rows) == pytest.approx(labels, abs=0.05)


@pytest.mark.parametrize(("n_rows", "epochs"), [(7, 2743), (10_000, 2), (100_001, 1)])
def test_training_uses_every_row_equally_often(monkeypatch, n_rows, epochs):
    original_gradients = FactorizationMachine.gradients
    usage_counts = Counter()

    def spy_gradients(fm, rows, labels):
        usage_counts.update(rows.features.tolist())
        return original_gradients(fm, rows, labels)

    monkeypatch.setattr(FactorizationMachine, "gradients", spy_gradients)
    rows = SparseRows(np.arange(n_rows), np.ones(n_rows), np.arange(n_rows + 1))
    factorization.fit(rows, np.ones(n_rows), n_features=n_rows, rank=1, steps=300)
    assert usage_counts == dict.fromkeys(range(n_rows), epochs)


def compute_reference_features(text: str, n_buckets: int) -> dict[int, float]:
    """Compute the expected features. Only valid for ASCII text without apostrophes."""
    tokens = re.findall(r" ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+", text)
    words = [crc32(token.strip().lower().encode()) % n_buckets for token in tokens]
    term_freqs = {word: count / len(words) for word, count in Counter(words).items()}
    char_patterns = [
        "[A-Za-z]",
        r"\d",
        r"[^\sA-Za-z\d]",
        "[A-Z]",
        r"[^\0-\x7f]",
        r"\n",
        r"\.",
    ]
    lines = text.split("\n")
    dense_features = [
        *(1, log(len(text)), 1 / sqrt(len(words)), log(len(text) / len(words))),
        *(len(re.findall(pattern, text)) / len(text) for pattern in char_patterns),
        len(term_freqs) / len(words),
        sqrt(sum(freq**2 for freq in term_freqs.values())),
        max(1 - (len(set(zip(words, words[1:], words[2:]))) + 2) / len(words), 0),
        (len("".join(lines)) - len("".join(set(lines)))) / len(text),
    ]
    return dict(enumerate(dense_features)) | {
        N_DENSE + w: sqrt(freq) for w, freq in term_freqs.items()
    }


def test_features_and_scores_match_reference_implementation(spark, model):
    text = "Tari mo, 42 times.\nBUY now!!\nBUY now!!\nsen  lu tari mo, 42"
    weights, factors = model.machine
    x = compute_reference_features(text, len(weights) - N_DENSE)
    inputs = pa.array([text.encode()]), pa.array([[]], pa.list_(pa.int64()))
    actual = describe(*inputs, character_classes(), len(weights) - N_DENSE)
    assert dict(zip(actual.features.tolist(), actual.values.tolist())) == pytest.approx(
        x
    )

    for i, (centre, scale) in enumerate(
        zip(model.centres, model.spreads, strict=True), 1
    ):
        x[i] = np.tanh((x[i] - centre) / (3 * scale))
    log_odds = sum(weights[i] * x[i] for i in x)
    log_odds += sum(
        factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(x, 2)
    )
    score = score_quality(create_corpus_df(spark, [(1, text)]), model).first().score
    assert score == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_learns_interactions_between_words_and_metadata(spark):
    docs = create_corpus_df(
        spark, [(i, ["hello there", "hola amigo"][i % 2]) for i in range(40)]
    )
    docs = docs.withColumn("site", F.expr("if(doc_id % 4 < 2, 'english', NULL)"))
    labels = [(i, int(i % 4 in (0, 3))) for i in range(40)]
    fitted_model = fit_quality_model(
        docs, create_labels_df(spark, labels), metadata=["site"], steps=200
    )
    assert sorted(r.doc_id for r in drop_low_quality(docs, fitted_model).collect()) == [
        i for i, label in labels if label
    ]


def test_training_sample_is_capped_at_max_training_rows(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        factorization, "fit", lambda rows, labels, *_: sample_sizes.append(len(labels))
    )
    docs = create_corpus_df(spark, [(i % 50, generate_text(i, 5)) for i in range(100)])
    fit_quality_model(
        docs,
        create_labels_df(spark, [(i, i % 2) for i in range(500)]),
        max_training_rows=20,
    )
    assert sample_sizes == [20]


def test_scores_edge_case_and_long_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, None, generate_text(1, 800_000), "twice", "twice"]
    docs = add_conflicting_columns(
        create_corpus_df(spark, [*enumerate(texts), (None, "twice")]), "score"
    )
    scored = score_quality(docs, model).collect()
    assert_conflicting_columns_preserved(scored)
    assert len(scored) == len(texts) + 1 and all(0 <= row.score <= 1 for row in scored)
    for equivalent_texts in (["twice"], ["", None]):
        assert len({row.score for row in scored if row.text in equivalent_texts}) == 1


def test_end_of_long_text_affects_score(spark, model):
    prefix = generate_text(1, 5000)
    suffix = generate_text(2, 50_000)
    docs = create_corpus_df(
        spark, [(1, prefix + suffix), (2, prefix + suffix.upper().replace(" ", "!! "))]
    )
    actual = drop_low_quality(add_conflicting_columns(docs, "score"), model).collect()
    assert [(row.doc_id, row.score) for row in actual] == [(1, "score")]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = create_corpus_df(spark, [(1, generate_text(7, 30))])
    loaded_model = load_model(spark, str(tmp_path / "model"))
    assert (
        score_quality(docs, loaded_model).collect()
        == score_quality(docs, model).collect()
    )


def test_model_fitted_without_labels_drops_no_rows(spark):
    untrained_model = fit_quality_model(
        create_corpus_df(spark, []), create_labels_df(spark, [])
    )
    assert score_quality(create_corpus_df(spark, []), untrained_model).collect() == []
    assert (
        drop_low_quality(
            create_corpus_df(spark, [(1, "text")]), untrained_model
        ).count()
        == 1
    )


def test_query_meets_recall_thresholds_on_held_out_documents(spark, sample_dir):
    result_df = queries.quality_scores(spark, sample_dir)
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    rows = result_df.collect()
    true_labels = {
        r["doc_id"]: r["quality"] for r in read_table_rows(sample_dir, "labels")
    }
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        predictions = [
            r.predicted
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_training_is_independent_of_held_out_labels_source_language_and_partitioning(
    spark, sample_dir
):
    docs = queries.read(spark, sample_dir)
    labels = queries.read(spark, sample_dir, "labels")
    flipped_quality = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    masked_docs = docs.withColumns(
        {"source": F.lit("x"), "lang": F.lit("x")}
    ).repartition(5)
    baseline_model = queries.train_quality_model(docs, labels)
    perturbed_model = queries.train_quality_model(
        masked_docs, labels.withColumn("quality", flipped_quality)
    )
    assert np.array_equal(
        baseline_model.machine.factors, perturbed_model.machine.factors
    )
