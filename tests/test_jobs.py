"""End-to-end job tests through the CLI, covering file and table inputs and recovery after a failure.

Input files contain the synthetic rows from ``made_up_tables``.
"""

import csv
import gzip
import random
from dataclasses import replace

import pytest

from tallymill import cli
from tallymill.classify.features import load_examples
from tallymill.classify.models import MODEL_FAMILIES, TrainingSet, score_rows
from tallymill.jobs import log_mining
from tallymill.jobs.incremental import DailyMediaCounts, RatingStore
from tallymill.jobs.recommendation import RecommendationSettings, run_recommendation
from tallymill.operators.metrics import accuracy
from tallymill.plans import (
    classifiers,
    classifiers_sql,
    ingest,
    ingest_sql,
    ratings_sql,
    recommenders,
    streams_sql,
    weblog_sql,
)
from tallymill.recommend import clusters
from tallymill.recommend.als import AlsSettings, AlsTrainer
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.ingest import (
    AccessLogTable,
    ChallengeTable,
    RatingTable,
    TagTable,
)
from tallymill.streaming.ratings import LatestRatings
from tallymill.weblog import media
from tests import made_up_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    remove_batch_commit,
    rows,
    fetch_sql_rows,
)

EDGE_CASE_TABLES = made_up_tables.generate_edge_case_tables()
EDGE_CASE_LOG = [line for _, line in EDGE_CASE_TABLES["access_log"]]


class SimulatedFailure(Exception):
    """Injected error that simulates a job failing mid-run."""


def stop(*args):
    raise SimulatedFailure


def write_lines(path, lines):
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_csv(path, records):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)
    return str(path)


@pytest.fixture
def run(spark):
    return lambda *arguments: cli.main([str(argument) for argument in arguments], spark)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / "output" / name))


def test_log_mining_from_gzip_files_resumes_after_failure(
    run, stored, odd_dir, tmp_path, monkeypatch, capsys
):
    write_lines(tmp_path / "logs" / "a.gz", EDGE_CASE_LOG[::2])
    write_lines(tmp_path / "logs" / "b.log", EDGE_CASE_LOG[1::2])
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(media, "media_top_bottom", stop)
        run("log-mining", tmp_path / "logs", tmp_path / "output")
    completed_files = stored("weekday_report").inputFiles()

    monkeypatch.setattr(log_mining, "request_counts", stop)
    run("log-mining", tmp_path / "logs", tmp_path / "output")
    assert (
        stored("weekday_report").inputFiles() == completed_files
        and "hit.mpg" in capsys.readouterr().out
    )
    assert_matches_sql(
        stored("weekday_report"), odd_dir, weblog_sql.WEEKDAY_REQUEST_EXTREMES
    )
    assert_matches_sql(stored("video_report"), odd_dir, weblog_sql.MEDIA_TOP_BOTTOM)


def test_recommendation_job_on_sample_tables(spark, stored, data_dir, tmp_path):
    baselines = {
        row[:3]: row[3:]
        for row in fetch_sql_rows(data_dir, ratings_sql.COHORT_BASELINE_ERRORS)
    }
    summary = recommenders.recommendation_job(
        spark, data_dir, str(tmp_path / "output")
    ).collect()
    errors, tags = (
        {row[:2]: row[2:] for row in stored(name).collect()}
        for name in ("error_report", "tag_report")
    )
    assert (len(summary), len(errors), len(tags)) == (5, 4, 4)
    for row in summary:
        for (config, cohort), by_split in errors.items():
            n_scored, baseline = baselines[row.split, "global_mean", cohort]
            assert row[f"n_{cohort}"] == n_scored
            assert row[f"rmse_{config}_{cohort}"] == by_split[row.split - 1] < baseline
        for (rank, side), by_split in tags.items():
            assert row[f"{side}_tag_{rank}"] == by_split[row.split - 1] is not None


def test_recommendation_from_csv_skips_completed_splits_on_restart(
    spark, stored, odd_dir, tmp_path, monkeypatch
):
    ratings_path = write_csv(
        tmp_path / "ratings.csv",
        [
            ("userId", "movieId", "rating", "timestamp"),
            *EDGE_CASE_TABLES["movie_ratings"],
        ],
    )
    tags_path = write_csv(
        tmp_path / "tags.csv",
        [("userId", "movieId", "tag", "timestamp"), *EDGE_CASE_TABLES["movie_tags"]],
    )
    settings = RecommendationSettings(
        {"quick": AlsSettings(rank=2, iterations=2)}, n_clusters=3
    )
    fit_all = AlsTrainer.fit_all
    split_clusters = clusters.split_clusters
    fitted_folds = []
    failing_splits = {3}

    def spy_fit_all(trainer, fits):
        fitted_folds.extend(fold for _, fold in fits)
        return fit_all(trainer, fits)

    def split_clusters_or_fail(model, split, k):
        return stop() if split in failing_splits else split_clusters(model, split, k)

    monkeypatch.setattr(AlsTrainer, "fit_all", spy_fit_all)
    monkeypatch.setattr(clusters, "split_clusters", split_clusters_or_fail)
    with pytest.raises(SimulatedFailure):
        run_recommendation(
            spark, ratings_path, tags_path, str(tmp_path / "output"), settings
        )
    failing_splits.clear()
    reports = run_recommendation(
        spark, ratings_path, tags_path, str(tmp_path / "output"), settings
    )

    assert sorted(fitted_folds) == [0, 1, 2, 2, 3, 4]
    scored_counts_sql = f"SELECT DISTINCT split, cohort, n_scored FROM ({ratings_sql.COHORT_BASELINE_ERRORS})"
    assert_matches_sql(
        reports.errors.filter("n_scored > 0").select("split", "cohort", "n_scored"),
        odd_dir,
        scored_counts_sql,
    )
    assert rows(stored("row_counts")) == [(len(EDGE_CASE_TABLES["movie_ratings"]), 14)]


def test_classification_job_on_sample_tables(spark, stored, data_dir, tmp_path):
    row_counts = dict(
        fetch_sql_rows(
            data_dir,
            classifiers_sql.CHALLENGES
            + "SELECT dataset, count(*) FROM usable GROUP BY 1",
        )
    )
    summary = classifiers.classification_job(
        spark, data_dir, str(tmp_path / "output")
    ).collect()
    assert sorted(row.model for row in summary) == ["forest", "logistic", "perceptron"]
    for row in summary:
        assert (row.n_train, row.n_test) == (row_counts["train"], row_counts["test"])
        assert min(row.cv_f1, row.sample_accuracy, row.accuracy, row.auc) > 0.7
    assert stored("tuning_report").count() == stored("comparison_report").count() == 3
    test_df = load_examples(spark, table_path(data_dir, "challenge_test")).examples
    reported_accuracy = {row.model: row.accuracy for row in summary}
    for family in MODEL_FAMILIES:
        model = family.model_type.load(
            str(tmp_path / "output" / "models" / family.name / "model")
        )
        assert (
            accuracy(score_rows(model, test_df)).first().accuracy
            == reported_accuracy[family.name]
        )


@pytest.mark.parametrize("width", [64, 256])
def test_last_field_is_label_for_any_feature_count(spark, tmp_path, width):
    records = [
        [*(random.Random(row).choices((-1, 1), k=width)), (-1) ** row]
        for row in range(20)
    ]
    loaded = load_examples(
        spark,
        write_csv(tmp_path / "wide.csv", [*records, [*records[0], -1], records[1][1:]]),
    )
    assert (loaded.n_rows, loaded.n_features) == (22, width)
    expected = [(list(map(float, row[:-1])), max(row[-1], 0)) for row in records]
    assert_same_rows(loaded.examples.select("features", "label").collect(), expected)


def test_compare_uses_tuned_parameters(run, stored, empty_dir, tmp_path, monkeypatch):
    table_paths = table_path(empty_dir, "challenge_train"), table_path(
        empty_dir, "challenge_test"
    )
    params_by_family = {}
    monkeypatch.setattr(
        TrainingSet,
        "fit",
        lambda _, family, params, seed: params_by_family.update({family.name: params}),
    )
    run("tune", *table_paths, tmp_path / "tuned")
    run(
        "compare",
        *table_paths,
        tmp_path / "output",
        "--parameters",
        tmp_path / "tuned" / "best_parameters",
    )
    assert params_by_family == {
        family.name: family.points()[0] for family in MODEL_FAMILIES
    }
    assert stored("comparison_report").count() == 3
    with pytest.raises(SystemExit):
        run("compare", *table_paths, tmp_path / "output")


def test_upsert_is_restartable_and_idempotent(
    spark, run, odd_dir, tmp_path, monkeypatch
):
    write_lines(
        tmp_path / "new" / "all.csv",
        [line for _, line in EDGE_CASE_TABLES["rating_lines"]],
    )
    start_from_args = "--start-from", table_path(odd_dir, "movie_ratings")
    store = RatingStore(spark, str(tmp_path / "store"))
    store.start_from(read_table(spark, odd_dir, "movie_ratings"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr("tallymill.jobs.incremental._most_copies", stop)
        run("upsert-ratings", tmp_path / "new", tmp_path / "store", *start_from_args)
    assert_matches_sql(store.ratings(), odd_dir, streams_sql.LATEST_RATINGS)

    for _ in range(2):
        run("upsert-ratings", tmp_path / "new", tmp_path / "store", *start_from_args)
        assert_matches_sql(store.ratings(), odd_dir, ingest_sql.UPSERTED_RATINGS)
        assert {("all.csv", '1,2,"4.0,5', 2), ("all.csv", "1,2", 2)} < set(
            rows(store.quarantine())
        )


def test_media_counts_skip_already_loaded_files(spark, run, odd_dir, tmp_path):
    for i in range(4):
        write_lines(tmp_path / "logs" / f"day {i}.gz", EDGE_CASE_LOG[i::4])
    store = DailyMediaCounts(spark, str(tmp_path / "store"))
    assert store.take_in(str(tmp_path / "logs"), max_files=1) == 1
    assert rows(store.loaded_files()) == [("day 0.gz",)]

    (tmp_path / "logs" / "day 0.gz").write_text("not gzip, so reading it would fail")
    assert_matches_sql(
        store.catch_up(str(tmp_path / "logs"), max_files=2),
        odd_dir,
        weblog_sql.DAILY_MEDIA_COUNTS,
    )
    run("count-media", tmp_path / "logs", tmp_path / "store")
    assert_matches_sql(store.counts(), odd_dir, weblog_sql.DAILY_MEDIA_COUNTS)


@pytest.mark.parametrize("pattern", ["logs", "logs/*", "logs/*/access.log"])
def test_loads_same_named_files_from_different_directories(
    spark, odd_dir, tmp_path, pattern
):
    store = DailyMediaCounts(spark, str(tmp_path / "store"))
    for i in range(2):
        write_lines(tmp_path / "logs" / f"web{i}" / "access.log", EDGE_CASE_LOG[i::2])
        store.catch_up(str(tmp_path / pattern))
    assert rows(store.loaded_files()) == [("web0/access.log",), ("web1/access.log",)]
    assert_matches_sql(store.counts(), odd_dir, weblog_sql.DAILY_MEDIA_COUNTS)


@pytest.mark.parametrize(
    ("query", "kind", "sql"),
    [
        (ingest.ingest_access_log, AccessLogTable, ingest_sql.LOG_DESTINATIONS),
        (ingest.ingest_ratings_csv, RatingTable, ingest_sql.RATING_RECORDS),
        (ingest.ingest_tags_csv, TagTable, ingest_sql.TAG_RECORDS),
        (ingest.ingest_challenges_csv, ChallengeTable, ingest_sql.CHALLENGE_RECORDS),
    ],
    ids=["log", "ratings", "tags", "challenges"],
)
def test_ingest_rerun_writes_no_duplicates(spark, odd_dir, tmp_path, query, kind, sql):
    query(spark, odd_dir, str(tmp_path))
    quarantined_rows = rows(kind(spark, str(tmp_path)).quarantine())
    query(spark, odd_dir, str(tmp_path))
    remove_batch_commit(tmp_path, 0)
    assert_matches_sql(query(spark, odd_dir, str(tmp_path)), odd_dir, sql)
    assert rows(kind(spark, str(tmp_path)).quarantine()) == quarantined_rows


def test_ingest_adds_only_new_files(spark, run, tmp_path):
    header = "userId,movieId,rating,timestamp"
    write_lines(
        tmp_path / "in" / "1.csv", [header, "1,2,3.5,4", "1,2,3.5,4", '1,2,"3,4', ""]
    )
    run("follow", "parsed-ratings", tmp_path / "in", tmp_path / "output")
    write_lines(tmp_path / "in" / "2.csv", [header, "guest,2,NaN"])
    for _ in range(2):
        run("follow", "parsed-ratings", tmp_path / "in", tmp_path / "output")
    table = RatingTable(spark, str(tmp_path / "output"))
    assert_same_rows(
        table.read().collect(), [(1, 2, 3.5, 4), (1, 2, 3.5, 4), (None, 2, None, None)]
    )
    assert rows(table.quarantine()) == [("1.csv", '1,2,"3,4')]


def test_follow_streams_from_parquet_table(spark, run, odd_dir, tmp_path):
    run("follow", "latest-ratings", table_path(odd_dir, "movie_ratings"), tmp_path)
    assert_matches_sql(
        LatestRatings(spark, str(tmp_path)).read(), odd_dir, streams_sql.LATEST_RATINGS
    )
    with pytest.raises(SystemExit):
        run("follow", "rating-drift", odd_dir, tmp_path)


def test_named_queries_can_be_listed_and_saved(run, stored, odd_dir, tmp_path, capsys):
    run("queries")
    listing = capsys.readouterr().out.splitlines()
    assert len(listing) == len(cli.named_queries()) and not any(
        line.endswith("None") for line in listing
    )
    run(
        "query",
        "host_traffic_ranking",
        odd_dir,
        "--output",
        tmp_path / "output",
        "--save",
        tmp_path / "output/rows",
    )
    assert_matches_sql(stored("rows"), odd_dir, weblog_sql.HOST_TRAFFIC_RANKING)
    assert rows(stored("host_ranking")) == rows(stored("rows"))
