"""Scalability tests: plans for large inputs bound shuffles, broadcasts and scans without changing results."""

import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import array, col, expr, lit, udf

from cohortstats.heart import HEART
from cohortstats.models import attribution, newton, predictors
from cohortstats.models import encoding as encodings
from cohortstats.models.encoding import Encoding
from cohortstats.models.predictors import (
    fit_fold_models,
    fit_classifier,
    predict_out_of_fold,
)
from cohortstats.operators import changes, lookup, records
from cohortstats.operators.contingency import category_counts
from cohortstats.operators.matching import match_by_rank
from cohortstats.operators.neighbours import nearest_neighbours
from cohortstats.plans.catalog import jobs, load_sql
from cohortstats.plans.dashboard import consolidation
from cohortstats.plans.inputs import load_raw_patients, load_scored_patients
from cohortstats.plans.learning import jobs as learning
from cohortstats.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    SHUFFLE_PARTITIONS_KEY,
    settings,
)
from cohortstats.sources.csv import read_written_csv
from cohortstats.sources.extracts import write_site_extracts
from cohortstats.sources.study_table import StudyTable
from cohortstats.sources.tables import read_table, write_routed_tables
from cohortstats.sources.uploads import UPLOAD_ORDER
from cohortstats.streaming.replay import replay_staged_batches, replay
from cohortstats.streaming.uploads import ingest_uploads
from cohortstats.streaming.views import SiteTotals, apply_changes
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def no_broadcast(spark):
    """Set the broadcast threshold so that every size-checked table exceeds it."""
    with settings(spark, {BROADCAST_BYTES_KEY: "-1"}):
        yield


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function and records ``measure(*args)`` for each call."""

    def install_spy(target, name: str, measure=lambda df, *_: df.count()) -> list:
        original, measurements = getattr(target, name), []

        def spy(*args, **kwargs):
            measurements.append(measure(*args))
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return measurements

    return install_spy


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_matches_broadcast_join_and_shuffles_few_rows(spark, watch, how):
    df = spark.range(0, 5000, 1, 2).selectExpr("id", "int(nullif(id, 1)) AS key")
    lookup_df = spark.range(0, 100, 1, 2).selectExpr(
        "nullif(id * 7, 0) AS key", "id AS found"
    )
    shuffled_counts = watch(lookup, "salted_join")
    assert_same_rows(
        *(
            lookup.Lookup(lookup_df, broadcast).sparse_join(df, ["key"], how)
            for broadcast in (False, True)
        )
    )
    assert max(shuffled_counts) < 150


def test_consolidation_does_not_broadcast_keys_above_threshold(
    spark, odd_dir, no_broadcast, watch, capsys
):
    raw_df = load_raw_patients(spark, odd_dir)
    uploaded_df = raw_df.filter("id % 2 = 0").withColumns(
        dict.fromkeys(UPLOAD_ORDER, lit(0))
    )
    watch(consolidation, "stage", lambda df: df.explain())
    consolidation.merge_current_records(
        raw_df, uploaded_df, read_table(spark, odd_dir, "patient_changes"), HEART
    ).explain()
    assert not re.search("BroadcastHashJoin.*LeftAnti", capsys.readouterr().out)


def test_categorical_draw_codegen_stays_within_jit_limit(spark, odd_dir, watch):
    def get_max_method_size(df) -> int:
        subtrees = df._jdf.queryExecution().debug().codegenToSeq()
        stages = [subtrees.apply(i) for i in range(subtrees.size())]
        # Exclude the stage that computes evidence: it only processes the few rows with a missing outcome.
        return max(
            (
                stage._3().maxMethodCodeSize()
                for stage in stages
                if has_no_evidence_columns(stage._1())
            ),
            default=0,
        )

    def has_no_evidence_columns(plan: str) -> bool:
        return not re.search(re.escape(plan.split()[0]) + ".*_evidence", plan)

    method_sizes = watch(type(spark.range(0)), "checkpoint", get_max_method_size)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        jobs()["multiple_imputation_tests"](spark, odd_dir)
    assert 0 < max(method_sizes) <= 8000


def test_pre_aggregation_preserves_category_counts(spark):
    df = spark.range(99).selectExpr(
        "id % 2 AS part", "nullif(id % 3, 2) AS ill", "nullif(id % 4, 0) AS a", "'x' b"
    )
    assert_same_rows(
        *(
            category_counts(df, ["a", "b"], "ill", ["part"], pre_agg)
            for pre_agg in (True, False)
        )
    )


def make_corrections(spark, version: int):
    """Build a batch of updates to 50 keys, half of which overlap with the previous version."""
    order_exprs = f"id + {100 * version} AS change_id", f"{version} AS changed_at"
    record_exprs = f"id + {25 * version} AS id", f"'version {version}' AS text"
    return spark.range(0, 50, 1, 1).selectExpr(
        *order_exprs, "false AS is_delete", *record_exprs
    )


def test_large_batch_shuffles_only_affected_records(
    spark, no_broadcast, watch, tmp_path
):
    table = StudyTable(spark, str(tmp_path), "id", ["id", "text"])
    shuffled_counts = watch(lookup, "salted_join")
    table.create(spark.range(4000).selectExpr("id", "'original' AS text"))
    for version in (1, 2, 3):
        table.apply(make_corrections(spark, version), version)
    counts = dict(table.read().groupBy("text").count().collect())
    assert (
        counts == {"original": 3900, "version 1": 25, "version 2": 25, "version 3": 50}
        and max(shuffled_counts) < 250
    )


def test_small_batch_after_large_batch_does_not_shuffle_stored_records(
    spark, watch, capsys, tmp_path
):
    table = StudyTable(spark, str(tmp_path), "id", ["id", "text"])
    table.create(spark.range(400).selectExpr("id", "'original' AS text"))
    table.apply(make_corrections(spark, 1), 1)
    watch(type(spark.range(0)), "checkpoint", lambda df: df.explain())
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        table.apply(make_corrections(spark, 2).filter("id = 60"), 2)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert dict(table.difference(2).select("text", "weight").collect()) == {
        "version 1": -1,
        "version 2": 1,
    }


def test_deduplication_skips_unique_keys_without_broadcast(
    spark, sample_dir, no_broadcast, watch
):
    compared_counts = watch(records, "_best_per_key")
    name = "deduplicate_patients"
    assert_same_rows(
        jobs()[name](spark, sample_dir), run_sql(load_sql(name), sample_dir)
    )
    assert max(compared_counts) < 300


def test_large_micro_batches_avoid_full_table_join(
    spark, sample_dir, no_broadcast, watch, tmp_path
):
    table = StudyTable(spark, str(tmp_path / "table"), HEART.key, HEART.columns)
    totals = SiteTotals(spark, str(tmp_path / "totals"), HEART, "chol")
    shuffled_counts = watch(lookup, "salted_join")
    table.create(load_raw_patients(spark, sample_dir))
    changes_df = read_table(spark, sample_dir, "patient_changes")
    replay(
        changes_df,
        lambda stream: apply_changes(stream, table, totals, str(tmp_path)),
        count=2,
        stateful=False,
    )
    assert_same_rows(
        totals.published.latest(), run_sql(load_sql("stream_apply_changes"), sample_dir)
    )
    assert max(shuffled_counts) < 500


def test_as_of_join_prunes_records_without_events(spark, watch):
    events_df = spark.range(9).selectExpr("id", "5 AS time")
    base_df = spark.range(4000).selectExpr("id", "id AS score")
    changes_df = spark.sql(
        "SELECT 1L AS change_id, 3L AS id, 2 AS changed_at, false AS is_delete, 99L AS score"
    )
    staged_counts = watch(changes, "stage")
    joined_df = changes.with_record_as_of(
        events_df, "time", base_df, changes_df, "id", ["score"]
    )
    assert dict(joined_df.select("id", "record.score").collect()) == {
        key: key for key in range(9)
    } | {3: 99}
    assert max(staged_counts) < 50


@pytest.mark.parametrize(
    "name",
    [
        "propensity_matched_effect",
        "matched_case_controls",
        "similar_patients",
        "export_deidentified_extract",
    ],
)
def test_jobs_that_deduplicate_patients_compare_only_duplicate_keys(
    spark, sample_dir, no_broadcast, watch, name
):
    def abort_with_row_count(df, *_):
        raise InterruptedError(df.count())

    watch(records, "_best_per_key", abort_with_row_count)
    with pytest.raises(InterruptedError) as exc_info:
        jobs()[name](spark, sample_dir)
    assert exc_info.value.args[0] < 300


def test_large_table_compaction_does_not_shuffle_unchanged_records(
    spark, watch, tmp_path
):
    table = StudyTable(spark, str(tmp_path), "id", ["id", "text"])
    with settings(spark, {ROWS_PER_TASK_KEY: "1000"}):
        table.create(
            spark.range(4000).selectExpr(
                "IF(id < 3990, id, NULL) AS id", "'original' AS text"
            )
        )
        hinted_counts = watch(type(spark.range(0)), "hint", lambda df, *_: df.count())
        for version in (1, 2):
            table.apply(make_corrections(spark, version), version)
            table.compact()
    assert dict(table.read().groupBy("text").count().collect()) == {
        "original": 3925,
        "version 1": 25,
        "version 2": 50,
    }
    assert max(hinted_counts) < 100


@pytest.fixture
def training(spark):
    """Return 600 labelled rows, their fitted encoding, and an accumulator that counts rows read."""
    columns = (
        "string(id % 7) AS fold",
        "double(id % 5) AS x",
        "string(nullif(id % 4, 0)) AS kind",
    )
    df = spark.range(0, 600, 1, 2).selectExpr(
        *columns, "int(id % 5 + id % 4 > id % 9) AS ill", "id % 6 % 4 grade"
    )
    rows_read = spark.sparkContext.accumulator(0)
    counting_filter = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()()
    return df.filter(counting_filter), Encoding.fit(df, ["x"], ["kind"]), rows_read


@pytest.mark.parametrize("label, classes", [("grade", 4), ("ill", 2)])
def test_large_training_set_is_encoded_once_and_yields_same_model(
    spark, training, label, classes
):
    df, encoding, rows_read = training
    with settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        model = fit_classifier(df, encoding, label, classes)
    assert model.converged and model.iterations > 2 and rows_read.value == 2 * 600
    assert np.allclose(
        model.weights, fit_classifier(df, encoding, label, classes).weights
    )


def test_large_training_set_is_encoded_once_for_all_folds(spark, training):
    df, encoding, rows_read = training
    with settings(spark, {ROWS_PER_TASK_KEY: "100"}):
        models = fit_fold_models(df, encoding, "ill", "fold")
    assert rows_read.value == 2 * 600
    assert np.allclose(
        models["3"].weights,
        fit_classifier(df.filter("fold != '3'"), encoding, "ill").weights,
    )


def test_listing_many_input_directories_uses_few_tasks(spark, tmp_path):
    for file_id in range(300):
        upload_dir = Path(tmp_path, "staging", "first", f"upload={file_id}_0")
        upload_dir.mkdir(parents=True)
        (upload_dir / "lines.csv").write_text("x\n1\n")
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "raw")
    tracker = spark.sparkContext.statusTracker()
    prior_jobs = set(tracker.getJobIdsForGroup())
    replay_staged_batches(
        spark,
        str(tmp_path / "staging"),
        input_dir,
        lambda: ingest_uploads(spark, input_dir, ["x"], output_dir),
    )
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages)
        <= spark.sparkContext.defaultParallelism
    )
    assert sorted(
        row.file_id for row in spark.read.parquet(output_dir).collect()
    ) == list(range(300))


def test_routed_rows_are_written_incrementally_without_sorting(spark, tmp_path):
    def wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("*.parquet"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("nothing was written before the last row")
            time.sleep(0.1)

    df = spark.range(0, 100_000, 1, 1).mapInArrow(wait_for_files, "id long")
    tables = write_routed_tables(
        df, str(tmp_path), expr("IF(id % 4 = 0, 'a', 'b')"), {"a": ["id"], "b": ["id"]}
    )
    assert (tables["a"].count(), tables["b"].count()) == (25_000, 75_000)


def test_risk_migration_joins_only_potentially_changed_patients(
    spark, sample_dir, no_broadcast, watch
):
    shuffled_counts = watch(lookup, "salted_join")
    name = "risk_level_migration"
    assert_same_rows(
        jobs()[name](spark, sample_dir), run_sql(load_sql(name), sample_dir)
    )
    assert max(shuffled_counts) < 500


def collect_stage_metrics(spark, action) -> list:
    """Run ``action`` and return the metrics for each stage it triggers."""
    tracker = spark.sparkContext.statusTracker()
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    prior_jobs = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [context.statusStore().lastStageAttempt(stage) for stage in stages]


def measure_shuffle_write(spark, action) -> tuple[int, int]:
    """Run ``action`` and return its total shuffle write as (records, bytes)."""
    metrics = collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in metrics), sum(
        stage.shuffleWriteBytes() for stage in metrics
    )


def test_creating_multi_file_table_shuffles_few_bytes(spark, sample_dir, tmp_path):
    table = StudyTable(spark, str(tmp_path), HEART.key, HEART.columns)
    raw_df = load_raw_patients(spark, sample_dir)
    with settings(spark, {ROWS_PER_TASK_KEY: "1000"}):
        _, shuffle_bytes = measure_shuffle_write(spark, lambda: table.create(raw_df))
    assert_same_rows(table.read().drop("change_id"), raw_df)
    assert len(table.read().inputFiles()) == 5 and shuffle_bytes < 40 * 5000


def run_matching(spark, strata: int) -> tuple[list, int]:
    """Match 4000 patients, the first 200 being cases, and return the ID pairs and shuffled row count."""
    patients_df = spark.range(0, 4000, 1, 2).selectExpr(
        "id", f"nullif(id % {strata}, 0) AS stratum"
    )
    pairs = []

    def collect_pairs() -> None:
        pairs.extend(
            match_by_rank(
                patients_df, ["stratum"], col("id") < 200, ["id"], ["id"]
            ).collect()
        )

    shuffled_rows, _ = measure_shuffle_write(spark, collect_pairs)
    return sorted((pair.case.id, pair.control.id) for pair in pairs), shuffled_rows


def test_unmatched_rows_in_large_strata_skip_pairing_shuffle(spark):
    with settings(spark, {ROWS_PER_TASK_KEY: "1000"}):
        pairs, shuffled_rows = run_matching(spark, strata=2)
    assert (
        pairs == [(case, case + 200) for case in range(200)]
        and shuffled_rows < 2.3 * 4000
    )


def test_small_strata_are_ranked_and_paired_in_one_shuffle(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs, shuffled_rows = run_matching(spark, strata=10)
    assert (
        pairs == [(case, case + 200) for case in range(200)]
        and shuffled_rows < 1.1 * 4000
    )


def max_rows_per_reducer(spark, action) -> float:
    """Return the highest per-stage mean of shuffle rows read per task, given a 2000-row target and two partitions."""
    aqe_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    with settings(
        spark, {ROWS_PER_TASK_KEY: "2000", SHUFFLE_PARTITIONS_KEY: "2", **aqe_conf}
    ):
        conf_before = spark.conf.getAll
        metrics = collect_stage_metrics(spark, action)
        assert spark.conf.getAll == conf_before
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in metrics
    )


@pytest.mark.parametrize("strata", [2, 400])
def test_matching_large_input_bounds_rows_per_task(spark, strata):
    patients_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id", f"nullif(id % {strata}, 0) AS stratum"
    )
    pairs = []

    def collect_pairs() -> None:
        pairs.extend(
            match_by_rank(
                patients_df, ["stratum"], col("id") < 20_000, ["id"], ["id"]
            ).collect()
        )

    assert max_rows_per_reducer(spark, collect_pairs) < 8000
    assert sorted((pair.case.id, pair.control.id) for pair in pairs) == [
        (n, n + 20_000) for n in range(20_000)
    ]


def test_deduplicating_many_keys_bounds_rows_per_task(spark):
    df = spark.range(0, 40_000, 1, 2).selectExpr(
        "greatest(id, 9) AS key", "nullif(id, 0) AS reading"
    )
    result = []
    assert (
        max_rows_per_reducer(
            spark,
            lambda: result.extend(
                records.deduplicate_by_completeness(df, "key").collect()
            ),
        )
        < 8000
    )
    assert sorted(result) == [(9, 1), *[(key, key) for key in range(10, 40_000)]]


def test_nearest_neighbours_ranks_only_heavily_duplicated_points_for_pruning(
    spark, watch
):
    candidates_df = spark.range(0, 4000, 1, 2).selectExpr(
        "id AS other", "double(greatest(id, 99)) AS x"
    )
    ranked_counts = watch(
        type(candidates_df),
        "withColumn",
        lambda df, name, _: df.count() if name == "_copy" else 0,
    )
    result = nearest_neighbours(
        spark.sql("SELECT 0D AS x"), candidates_df, ["x"], "other", 3
    )
    assert (
        dict(result.select("rank", "other").collect()) == {1: 0, 2: 1, 3: 2}
        and 100 <= max(ranked_counts) < 150
    )


def test_folds_are_fitted_and_scored_without_building_feature_arrays(
    spark, training, watch
):
    df, encoding, _ = training
    input_schemas = watch(
        type(df), "mapInArrow", lambda input_df, *_: input_df.schema.simpleString()
    )
    models = fit_fold_models(df, encoding, "ill", "fold")
    features = array(lit(1.0), *[feature.value for feature in encoding.features()])
    scored_df = predict_out_of_fold(df, models, "fold")
    for fold, feature_values, probability in scored_df.select(
        "fold", features, "probability"
    ).collect():
        assert probability == pytest.approx(
            1 / (1 + np.exp(-np.dot(models[fold].weights[1], feature_values)))
        )
    assert input_schemas and not any("array" in schema for schema in input_schemas)


def test_encoded_inputs_have_one_value_per_field_and_unpack_to_features(spark):
    readings = [None, float("nan"), float("inf"), -5.0, 2.0, 3.0, 99.0]
    df = spark.createDataFrame(
        [(x, "a" if x else None) for x in readings], "x double, kind string"
    )
    encoding = Encoding(
        {"x": [0.0, 4.0, 9.0]},
        {"x": [1, 3]},
        ["kind"],
        Encoding.fit(df, ["x"], ["kind"]).levels,
    )
    expected = array(*[feature.value for feature in encoding.features()])
    inputs, features = (
        column.combine_chunks()
        for column in df.select(encoding.inputs(), expected).toArrow()
    )
    numeric_features, active_indices = encoding.layout().unpack(inputs)
    assert [str(field.type) for field in inputs.type] == ["double", "int64"]
    assert (
        np.hstack([numeric_features, active_indices == 4]).tolist()
        == features.to_pylist()
    )


@pytest.mark.parametrize("label, classes", [("grade", 4), ("ill", 2)])
def test_native_scoring_avoids_python_udfs_and_matches_batch_scoring(
    training, monkeypatch, capsys, label, classes
):
    train_df, encoding, _ = training
    model = fit_classifier(train_df, encoding, label, classes)
    probability_cols = [f"p_{n}" for n in range(classes)]
    readings = [None, float("nan"), float("inf"), -5.0, 2.5]
    kinds = [None, "1", "3", "unseen"]
    test_df = train_df.sparkSession.createDataFrame(
        [(f"{x} {kind}", x, kind) for x in readings for kind in kinds]
    )
    test_df = test_df.toDF("name", "x", "kind")
    scored_df = model.with_probabilities(test_df, probability_cols)
    scored_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    monkeypatch.setattr(predictors, "_SEARCHED_LEVELS", 0)
    assert_same_rows(scored_df, model.with_probabilities(test_df, probability_cols))


def test_classifying_large_study_skips_staging_and_stays_within_jit_limit(
    spark, sample_dir, watch
):
    def get_max_method_size(df, _) -> int:
        subtrees = df._jdf.queryExecution().debug().codegenToSeq()
        return max(
            subtrees.apply(i)._3().maxMethodCodeSize() for i in range(subtrees.size())
        )

    expected = learning.disease_classifier(spark, sample_dir)
    staged_counts = watch(learning, "stage")
    method_sizes = watch(learning, "store", get_max_method_size)
    with settings(spark, {ROWS_PER_TASK_KEY: "2000"}):
        assert_same_rows(learning.disease_classifier(spark, sample_dir), expected)
    assert not staged_counts and 0 < max(method_sizes) <= 8000


def test_serialised_block_round_trips_and_uses_about_one_byte_per_value():
    row_ids = np.arange(5000)
    features = np.array(
        [
            row_ids % 1000 / 7,
            row_ids % 256 / 3,
            *[row_ids % step == 0 for step in range(1, 19)],
        ]
    )
    block = newton.Block(
        features,
        row_ids % 4 * 1.0,
        np.full(5000, -1, np.int32),
        np.array([0]),
        np.array([[20]]),
    )
    (serialised,) = newton._serialise_blocks(iter, [block])
    (restored,) = newton._deserialise_blocks([serialised])
    assert all(
        np.array_equal(value, getattr(restored, name))
        for name, value in vars(block).items()
    )
    assert serialised["size"][0].as_py() < 2 * features.size


def test_encoding_pre_aggregates_rows_before_melting_categories(spark, watch):
    df = spark.range(0, 900, 1, 2).selectExpr(
        "id AS x", "id % 3 = 0 AS flag", "double(IF(id < 100, '-0', '0')) z"
    )
    melt_input_counts = watch(encodings, "melt")
    levels = Encoding.fit(df, ["x"], ["flag", "z"]).levels
    assert [name for _, name in levels] == [
        "0.0",
        "false",
        "true",
        "-0.0",
    ] and melt_input_counts == [4]


def test_low_dimensional_encoding_produces_equivalent_dense_vectors(spark, training):
    df, encoding, _ = training
    expected = df.withColumn(
        "expected", array(*[feature.value for feature in encoding.features()])
    )
    examples = encoding.examples(expected, "ill", keep=["expected"]).collect()
    assert len(examples) == 600
    assert all(
        isinstance(row.features, DenseVector) and list(row.features) == row.expected
        for row in examples
    )


def test_tree_shap_deduplicates_rows_with_identical_split_decisions(watch):
    tree = attribution._build_leaf(1.0, {0: 0.5})
    values = np.arange(4100.0) % 41
    for threshold in range(40):
        tree = attribution.Split(
            0, threshold, 1, attribution._build_leaf(threshold, {0: 0.01}), tree
        )
    expected = np.zeros((1, len(values)))
    attribution._add_contributions(
        tree, lambda _: values, np.zeros(len(values), dtype=np.intp), expected
    )
    row_counts = watch(
        attribution,
        "_add_contributions",
        lambda _node, _feature, failed_masks, _totals: len(failed_masks),
    )
    assert (
        attribution._tree_shap_values(tree, lambda _: values, *expected.shape)
        == expected
    ).all() and max(row_counts) == 41


def test_large_extracts_shuffle_few_bytes_and_round_trip(spark, sample_dir, tmp_path):
    site = expr("get(array('Zörn/B', 'O\\'Neil, East'), int(id % 3))")
    df = load_scored_patients(spark, sample_dir).withColumn("site", site)
    paths = [tmp_path / "small", tmp_path / "large"]
    write_site_extracts(df, "site", str(paths[0]))
    with settings(spark, {ROWS_PER_TASK_KEY: "4000"}):
        _, shuffle_bytes = measure_shuffle_write(
            spark, lambda: write_site_extracts(df, "site", str(paths[1]))
        )
    assert_same_rows(*(read_written_csv(spark, str(path), df.schema) for path in paths))
    assert len(list(paths[1].glob("*/*.csv"))) == 3 and shuffle_bytes < 40 * 5000
