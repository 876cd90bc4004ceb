import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from candlemill.operators import cell_search, neighbours, retrieval, skew, word_search
from candlemill.operators.encoders import (
    distinct_words,
    hashing_encoder,
    sentence_encoder,
)
from candlemill.operators.vector_cells import VectorStats
from candlemill.operators.word_search import find_most_similar_sets
from candlemill.plans import embeddings
from candlemill.queries import vectors
from candlemill.sources import layouts
from candlemill.sources.stored_table import StoredTable
from candlemill.sources.vector_index import load_index
from tests.support import (
    CREATED_AT,
    LOADED_AT,
    assert_same_rows,
    at,
    get_data_file_mtimes,
    frame,
    get_physical_plan,
    session_settings,
    table,
    values,
)

CELL_SEARCH_OPTIONS = {"max_broadcast_queries": 0}


def make_vectors_df(spark, id_column, matrix):
    return frame(
        spark,
        f"{id_column} long, embedding array<float>",
        [*enumerate(matrix.tolist()), (-1, None)],
    )


def read_vectors(data_dir, table_name, id_column):
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").dropna(subset="embedding")
    return pd.DataFrame(np.stack(pdf["embedding"]).astype(float), pdf[id_column])


def brute_force_knn(queries, corpus, k, normalize=False):
    def prepare_vectors(matrix):
        rows = dict(enumerate(matrix.astype(float)))
        return (
            {n: row / np.linalg.norm(row) for n, row in rows.items() if row.any()}
            if normalize
            else rows
        )

    corpus_by_id = prepare_vectors(corpus)
    for query_id, query in prepare_vectors(queries).items():
        ranked = sorted(
            (float(np.linalg.norm(query - row)), n) for n, row in corpus_by_id.items()
        )
        yield from (
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        )


def assert_high_recall(hits, queries, corpus, exclude_self=False):
    hits = pd.DataFrame(values(hits), columns=["query", "rank", "found", "distance"])
    assert sorted(hits["query"].unique()) == sorted(queries.index)
    true_positives = 0
    for query_id, query_hits in hits.groupby("query"):
        distances = pd.Series(
            np.linalg.norm(
                corpus.to_numpy() - queries.loc[query_id].to_numpy(), axis=1
            ),
            corpus.index,
        )
        distances = distances.drop(query_id) if exclude_self else distances
        assert (
            list(query_hits["rank"]) == [1, 2, 3, 4, 5]
            and query_hits["found"].is_unique
        )
        assert query_hits.equals(query_hits.sort_values(["distance", "found"]))
        assert np.allclose(
            query_hits["distance"],
            distances[query_hits["found"]],
            rtol=1e-12,
            atol=1e-12,
        )
        true_positives += (
            query_hits["distance"] <= distances.nsmallest(5).max() + 1e-12
        ).sum()
    assert true_positives >= 0.9 * len(hits)


@pytest.fixture(scope="module")
def awkward_vectors():
    """Return queries and a corpus with skewed clusters, a zero vector, a scaled copy and one third identical rows."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6)) * 2
    corpus, queries = (
        centroids[rng.zipf(1.6, n) % 12] + rng.normal(size=(n, 6)) for n in (900, 120)
    )
    corpus[::3], corpus[1], corpus[2] = corpus[0], 0, 2 * corpus[4]
    queries[0], queries[1], queries[2], queries[3] = corpus[0], 0, corpus[4], 1e4
    return queries.astype(np.float32), corpus.astype(np.float32)


@pytest.mark.parametrize("unit", [False, True])
@pytest.mark.parametrize("plan", [{}, CELL_SEARCH_OPTIONS], ids=["scan", "cells"])
def test_exact_search_plans_match_brute_force(
    spark, awkward_vectors, monkeypatch, plan, unit
):
    monkeypatch.setattr(cell_search, "_LANE_QUERIES", 16)
    monkeypatch.setattr(cell_search, "_SHARD_VECTORS", 50)
    queries, corpus = awkward_vectors
    hits_df = neighbours.nearest(
        make_vectors_df(spark, "query_id", queries),
        make_vectors_df(spark, "id", corpus),
        7,
        unit,
        **plan,
    )
    assert_same_rows(hits_df, brute_force_knn(queries, corpus, 7, unit))


@pytest.mark.parametrize("plan", [{}, CELL_SEARCH_OPTIONS], ids=["scan", "cells"])
def test_ties_across_cells_are_broken_by_smallest_id(spark, plan):
    grid = (
        np.random.default_rng(1).permutation(np.indices((12, 12)).reshape(2, -1).T)
        + 1000.0
    )
    hits_df = neighbours.nearest(
        make_vectors_df(spark, "query_id", grid),
        make_vectors_df(spark, "id", grid),
        3,
        **plan,
    )
    assert_same_rows(hits_df, brute_force_knn(grid, grid, 3))


@pytest.mark.parametrize(
    "plan", [{}, {"recall": neighbours.APPROXIMATE_RECALL}], ids=["scan", "cells"]
)
@pytest.mark.parametrize(("query_count", "stored_count"), [(2, 3), (2, 0), (0, 3)])
def test_search_handles_empty_inputs_and_fewer_than_k_vectors(
    spark, plan, query_count, stored_count
):
    queries = np.eye(4)[:query_count]
    corpus = 2 * np.eye(4)[:stored_count]
    hits_df = neighbours.nearest(
        make_vectors_df(spark, "query_id", queries),
        make_vectors_df(spark, "id", corpus),
        5,
        **plan,
    )
    assert_same_rows(hits_df, brute_force_knn(queries, corpus, 5))


@pytest.mark.parametrize(
    ("spread", "grouping"), [(0.01, "small_group"), (100.0, "cell_group")]
)
def test_smaller_groups_are_used_only_if_they_shuffle_fewer_rows(
    spark, monkeypatch, spread, grouping
):
    monkeypatch.setattr(cell_search, "_LANE_QUERIES", 50)
    shuffle_rows = {}
    original_grid = cell_search._grid
    used_groupings = []
    original_visits = cell_search._group_visits

    def spy_on_grid(probes, visited, name):
        shuffle_rows[name] = cell_search._estimate_shuffle_rows(
            grid := original_grid(probes, visited, name)
        )
        return grid

    def spy_on_visits(probes, name):
        used_groupings.append(name)
        return original_visits(probes, name)

    monkeypatch.setattr(cell_search, "_grid", spy_on_grid)
    monkeypatch.setattr(cell_search, "_group_visits", spy_on_visits)
    rng = np.random.default_rng(3)
    line = np.arange(900.0).reshape(-1, 1) * np.eye(32)[0] / 100
    corpus, queries = (
        rng.normal(points, spread).astype(np.float32) for points in (line, line[::2])
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        queries_df = make_vectors_df(spark, "query_id", queries)
        corpus_df = make_vectors_df(spark, "id", corpus)
        assert_same_rows(
            neighbours.nearest(queries_df, corpus_df, 5, **CELL_SEARCH_OPTIONS),
            brute_force_knn(queries, corpus, 5),
        )
    assert used_groupings[-1] == min(shuffle_rows, key=shuffle_rows.get) == grouping


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_limit_duplicate_vectors_shuffles_only_heavily_duplicated_vectors(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(
        cell_search, "_MAX_COPIED_VECTORS", most_broadcast, raising=False
    )
    expected = [
        (1, [1.0]),
        (2, [1.0]),
        (3, [2.0]),
        (3, [2.0]),
        (4, None),
        (5, None),
        (6, []),
    ]
    members_df = frame(
        spark,
        "id long, embedding array<float>",
        [(9, [1.0]), (8, None), (2, [1.0]), *expected],
    )
    result_df = cell_search.limit_duplicate_vectors(members_df, 2)
    assert values(result_df) == expected
    assert (
        ("LeftSemi" in get_physical_plan(result_df))
        == ("Broadcast" in get_physical_plan(result_df))
        == (most_broadcast > 0)
    )
    assert values(cell_search.limit_duplicate_vectors(members_df.limit(0), 2)) == []


def test_find_similar_rows_includes_duplicates_but_excludes_self(spark):
    hits_df = retrieval.find_similar_rows(
        make_vectors_df(spark, "id", np.ones((40, 3))), k=2
    )
    expected = [
        (n, rank, other, 0.0)
        for n in range(40)
        for rank, other in enumerate([m for m in range(3) if m != n][:2], 1)
    ]
    assert_same_rows(hits_df, expected)


@pytest.mark.parametrize(
    "query", [vectors.approx_nearest_documents, vectors.search_saved_index]
)
def test_approximate_search_has_high_recall(spark, data_dir, query):
    questions = read_vectors(data_dir, "chat_questions", "question_id")
    assert_high_recall(
        query(spark, data_dir),
        questions,
        read_vectors(data_dir, "stock_embeddings", "id"),
    )


def test_similar_bars_has_high_recall(spark, data_dir):
    corpus = read_vectors(data_dir, "stock_embeddings", "id")
    assert_high_recall(
        vectors.similar_bars(spark, data_dir), corpus, corpus, exclude_self=True
    )


@pytest.mark.parametrize("rank", [8, 64])
def test_recall_stays_high_on_unclustered_vectors(spark, tmp_path, rank):
    rng = np.random.default_rng(rank)
    basis = rng.normal(size=(rank, 64)) if rank < 64 else np.eye(64)
    corpus, queries = (
        (rng.normal(size=(n, rank)) @ basis).astype(np.float32) for n in (2_500, 1_500)
    )
    corpus_df = make_vectors_df(spark, "id", corpus)
    queries_df = make_vectors_df(spark, "query_id", queries)
    corpus = pd.DataFrame(corpus, dtype=float)
    queries = pd.DataFrame(queries, dtype=float)
    assert_high_recall(
        retrieval.find_similar_rows(corpus_df), corpus, corpus, exclude_self=True
    )
    assert_high_recall(
        neighbours.nearest(
            queries_df, corpus_df, 5, recall=neighbours.APPROXIMATE_RECALL
        ),
        queries,
        corpus,
    )
    embeddings.build_vector_index(corpus_df, str(tmp_path))
    assert_high_recall(
        neighbours.search_index(queries_df, load_index(spark, str(tmp_path), 5), 5),
        queries,
        corpus,
    )


def test_centroids_too_large_to_broadcast_are_read_in_blocks(
    spark, awkward_vectors, tmp_path, monkeypatch
):
    assert (
        VectorStats(rows=10**10, distinct=10**10, dimension=1_536).cell_count == 10**5
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 200)
    queries, corpus = awkward_vectors
    cells = embeddings.build_vector_index(
        make_vectors_df(spark, "id", corpus), str(tmp_path)
    )
    assert cells.centres.count() == 30
    queries_df = make_vectors_df(spark, "query_id", queries)
    hits_df = neighbours.search_index(
        queries_df, load_index(spark, str(tmp_path), 40), 40, neighbours.EXACT
    )
    assert_same_rows(hits_df, brute_force_knn(queries, corpus, 40))


def test_saved_index_reads_only_probed_partitions(spark, tmp_path):
    corpus = np.arange(400.0).reshape(-1, 1) * [1, 0]
    embeddings.build_vector_index(make_vectors_df(spark, "id", corpus), str(tmp_path))
    pruned_files = [
        path
        for path in get_data_file_mtimes(tmp_path)
        if "members" in path.parts and pd.read_parquet(path)["id"].min() > 60
    ]
    for path in pruned_files:
        path.write_text("broken on purpose")
    index = load_index(spark, str(tmp_path), 3)
    for recall in (neighbours.EXACT, neighbours.APPROXIMATE_RECALL):
        hits_df = neighbours.search_index(
            make_vectors_df(spark, "query_id", corpus[:1]), index, 3, recall
        )
        assert pruned_files and values(hits_df, "id") == [0, 1, 2]


def test_centroids_converge_to_cell_means(spark, data_dir):
    corpus = read_vectors(data_dir, "stock_embeddings", "id").sort_index()
    assignments = pd.DataFrame(
        values(vectors.build_vector_cells(spark, data_dir)),
        columns=["id", "cell", "distance"],
    )
    cell_count = math.ceil(math.sqrt(len(corpus)))
    centroids = corpus.groupby(assignments["cell"].to_numpy()).mean()
    assert list(assignments["id"]) == list(corpus.index)
    assert (
        set(centroids.index) <= set(range(cell_count))
        and len(centroids) >= cell_count / 2
    )
    assert np.allclose(
        assignments["distance"],
        np.linalg.norm(
            corpus.to_numpy() - centroids.loc[assignments["cell"]].to_numpy(), axis=1
        ),
    )
    min_distances = np.min(
        [
            np.linalg.norm(corpus - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ],
        axis=0,
    )
    assert (assignments["distance"] <= min_distances + 1e-9).mean() >= 0.95


def test_saved_index_reports_fit_metrics_and_supports_exact_search(
    spark, awkward_vectors, tmp_path
):
    queries, corpus = awkward_vectors
    cells = embeddings.build_vector_index(
        make_vectors_df(spark, "id", corpus), str(tmp_path)
    )
    index = load_index(spark, str(tmp_path))
    assert cells.iterations >= 1
    assert cells.squared_distance_sum == pytest.approx(
        sum(distance**2 for distance in values(index.members, "distance"))
    )
    assert len(set(values(index.members.where("id % 3 = 0"), "cell"))) == 1
    hits_df = neighbours.search_index(
        make_vectors_df(spark, "query_id", queries), index, 4, neighbours.EXACT
    )
    assert_same_rows(hits_df, brute_force_knn(queries, corpus, 4))


def test_hashing_encoder_output_depends_only_on_words(spark):
    texts = ["Up 2.5% đơn", "  up 2.5% đơn\n", "other words", "😀 -- !", "", None]
    encoded_df = hashing_encoder()(
        frame(spark, "n int, text string", enumerate(texts)), "text"
    )
    baseline, same_words, other_words, *no_words = [
        vector for _, vector in values(encoded_df, "n", "embedding")
    ]
    assert baseline == same_words != other_words and no_words == [None] * 3
    assert len(baseline) == 384 and np.linalg.norm(baseline) == pytest.approx(
        1, abs=1e-6
    )


def test_analyses_with_shared_words_have_higher_cosine_similarity(spark, data_dir):
    contents = (
        pd.read_parquet(f"{data_dir}/stock_analyses.parquet")
        .set_index("id")["content"]
        .fillna("")
    )
    embedded = values(vectors.embed_analyses(spark, data_dir))
    assert {n: has_vector for n, has_vector, _ in embedded} == {
        n: any(map(str.isalnum, text)) for n, text in contents.items()
    }
    docs = [
        (set(contents[n].lower().split()), np.array(vector))
        for n, has_vector, vector in embedded
        if has_vector
    ]
    similarities = [
        (len(a & b) / len(a | b), x @ y) for (a, x), (b, y) in combinations(docs, 2)
    ]
    similar_mean = np.mean(
        [cosine for jaccard, cosine in similarities if jaccard >= 0.5]
    )
    unrelated_mean = np.mean(
        [cosine for jaccard, cosine in similarities if jaccard == 0]
    )
    assert similar_mean >= unrelated_mean + 0.2


def make_length_encoder(dimension):
    return sentence_encoder(
        lambda: lambda texts: np.array([[len(text)] * dimension for text in texts])
    )


def test_custom_encoder_is_applied_only_to_new_analyses(spark, warehouse):
    vector_table = warehouse.table(layouts.ANALYSIS_VECTORS)
    rows = [
        {"id": n, "content": text, "created_at": CREATED_AT}
        for n, text in enumerate(["abc", "...", None, "later"])
    ]
    embeddings.embed_analyses(
        table(spark, "stock_analyses", rows[:3]), vector_table, make_length_encoder(1)
    )
    embeddings.embed_analyses(
        table(spark, "stock_analyses", rows), vector_table, make_length_encoder(2)
    )
    assert values(vector_table.read(), "id", "content", "embedding") == [
        (0, "abc", [3]),
        (1, "...", None),
        (2, None, None),
        (3, "later", [5, 5]),
    ]


def test_refresh_backfills_idempotently_and_rejects_dimension_mismatch(spark, tmp_path):
    days = [at(f"2025-03-0{day} 15:00") for day in (2, 3, 4)]
    bars_df = table(
        spark,
        "stock_data",
        [{"symbol": "A", "ts": ts, "close": 10.0 * 2**n} for n, ts in enumerate(days)]
        + [{}],
    )
    base_row = {
        "symbol": "A",
        "document": "kept",
        "metadata": '{"a": 1}',
        "created_at": CREATED_AT,
    }
    initial_rows = [
        base_row | {"id": 7, "ts": days[0], "embedding": [0.0] * 4},
        base_row | {"id": 3, "ts": days[1]},
        base_row | {"id": 1},
    ]
    vector_table = StoredTable(
        spark,
        str(tmp_path / "store"),
        layouts.BAR_VECTORS,
        table(spark, "stock_embeddings", initial_rows),
    )

    with pytest.raises(Exception, match="dimension 4, not 3"):
        embeddings.refresh_bar_embeddings(
            bars_df, vector_table, LOADED_AT, make_length_encoder(3)
        )
    assert values(
        embeddings.refresh_bar_embeddings(bars_df, vector_table, LOADED_AT),
        "ts",
        "action",
    ) == [
        (days[1], "filled"),
        (days[2], "inserted"),
    ]
    unchanged, filled, inserted = vector_table.read().orderBy("ts").collect()
    assert (unchanged.id, unchanged.document, unchanged.embedding) == (
        7,
        "kept",
        [0.0] * 4,
    )
    assert (filled.id, filled.metadata, filled.created_at, len(filled.embedding)) == (
        3,
        '{"a": 1}',
        CREATED_AT,
        4,
    )
    assert (
        inserted.metadata,
        inserted.created_at,
        inserted.day_of_week,
        inserted.price_change_pct,
    ) == (
        "{}",
        LOADED_AT,
        2,
        100,
    )
    assert inserted.id > 7 and inserted.document == (
        "A at 2025-03-04 15:00:00: close 40.0000, day of week 2, hour 15, "
        "price change in percent 100.0000, volume change in percent n/a."
    )
    assert (
        values(
            embeddings.refresh_bar_embeddings(bars_df, vector_table, at("2026-01-01"))
        )
        == []
    )
    assert vector_table.read().orderBy("ts").collect() == [unchanged, filled, inserted]


def test_every_bar_has_an_embedding_after_refresh(spark, data_dir):
    key_columns = ["symbol", "ts"]
    bars, existing = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        .dropna(subset=key_columns)
        .set_index(key_columns)
        for name in ("stock_data", "stock_embeddings")
    )
    result = (
        vectors.refresh_bar_embeddings(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(key_columns)
    )
    keys_by_action = {
        action: set(rows.index) for action, rows in result.groupby("action")
    }
    assert result.index.is_unique and set(result.index) == set(bars.index) | set(
        existing.index
    )
    assert keys_by_action["inserted"] == set(bars.index) - set(existing.index)
    assert keys_by_action.get("filled", set()) == set(bars.index) & set(
        existing.index[existing["embedding"].isna()]
    )
    new_vectors = np.stack(result.loc[result["action"] != "kept", "embedding"])
    assert new_vectors.shape[1] == 64 and np.allclose(
        np.linalg.norm(new_vectors, axis=1), 1
    )


def test_retrieve_by_text_ranks_documents_by_word_overlap(spark):
    # The questions and documents are synthetic test data.
    questions_df = frame(
        spark,
        "question_id long, question string",
        [(1, "Is copper volume thin?"), (2, "?")],
    )
    documents_df = frame(
        spark,
        "id long, document string",
        enumerate(["gold rallied", "copper volume is thin", "copper fell", None]),
    )
    hits_df = retrieval.retrieve_by_text(
        questions_df, documents_df, hashing_encoder(), k=2
    )
    assert_same_rows(
        hits_df.select("question_id", "rank", "id", "similarity"),
        [(1, 1, 1, 1.0), (1, 2, 2, 8**-0.5)],
        1e-6,
    )


def top_k_by_word_overlap(queries, documents, k):
    for query_id, query_words in queries:
        scores = (
            (
                len({*query_words} & {*doc_words}) ** 2
                / len(query_words)
                / len(doc_words),
                n,
            )
            for n, doc_words in documents
            if query_words and doc_words
        )
        top_k = sorted(scores, key=lambda pair: (-round(pair[0], 12), pair[1]))[:k]
        yield from (
            (query_id, rank, n, score**0.5) for rank, (score, n) in enumerate(top_k, 1)
        )


def test_inverted_index_matches_brute_force(spark):
    rng = random.Random(5)

    def make_word_sets(count, max_words):
        sizes = (rng.randint(0, max_words) for _ in range(count))
        return [
            (n, list({str(int(rng.paretovariate(0.5))) for _ in range(size)}))
            for n, size in enumerate(sizes)
        ]

    queries = [*make_word_sets(150, 9), (-1, ["unknown"])]
    documents = make_word_sets(900, 25)
    inputs = {"query_id": queries, "id": documents}
    dfs = (
        frame(spark, f"{id_column} long, words array<string>", rows)
        for id_column, rows in inputs.items()
    )
    assert_same_rows(
        find_most_similar_sets(*dfs, 4), top_k_by_word_overlap(queries, documents, 4)
    )


def make_word_tables(spark, queries, documents):
    inputs = {"query_id": queries, "id": documents}
    return [
        frame(spark, f"{id_column} long, words array<string>", rows)
        for id_column, rows in inputs.items()
    ]


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_common_words_do_not_cause_quadratic_shuffle_growth(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    shuffle_bytes = []
    for count in (200, 800):
        queries, documents = (
            [(n, rng.sample(words, 8)) for n in range(count)] for _ in range(2)
        )
        bytes_before = get_shuffle_write_bytes(spark)
        hits_df = find_most_similar_sets(
            *make_word_tables(spark, queries, documents), 5
        )
        assert_same_rows(hits_df, top_k_by_word_overlap(queries, documents, 5))
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert 0 < shuffle_bytes[1] < 5 * shuffle_bytes[0]


@pytest.mark.parametrize("count", [0, 2, 120])
def test_word_search_with_small_shards_and_batches_matches_brute_force(
    spark, monkeypatch, count
):
    monkeypatch.setattr(word_search, "_SHARD_WORDS", 150)
    monkeypatch.setattr(word_search, "_LANE_WORDS", 150)
    rng = random.Random(count)
    words = [f"w{i}" for i in range(60)]
    queries, documents = (
        [(-n, rng.sample(words, rng.randint(1, 20))) for n in range(size)]
        for size in (40, count)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        hits_df = find_most_similar_sets(
            *make_word_tables(spark, queries, [*documents, (None, words)]), 5
        )
        assert_same_rows(hits_df, top_k_by_word_overlap(queries, documents, 5))


def test_retrieve_by_question_text_matches_brute_force(spark, data_dir):
    queries, documents = (
        values(
            spark.read.parquet(f"{data_dir}/{name}.parquet").select(
                id_column, distinct_words(text_column)
            )
        )
        for name, id_column, text_column in [
            ("chat_questions", "question_id", "question"),
            ("stock_embeddings", "id", "document"),
        ]
    )
    hits_df = vectors.retrieve_by_question_text(spark, data_dir).select(
        "question_id", "rank", "id", "similarity"
    )
    assert_same_rows(hits_df, top_k_by_word_overlap(queries, documents, 5))
