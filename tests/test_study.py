"""End-to-end study tests on ten synthetic patients, with expected values computed independently of Spark."""

from dataclasses import replace

import pytest

from cohortstats.cli import main
from cohortstats.functions.bands import Bands
from cohortstats.heart import HEART
from cohortstats.operators.cleaning import CleaningRules
from cohortstats.operators.stratification import RiskFactor, RiskRules
from cohortstats.plans.dashboard.export import Report, run_study
from cohortstats.sources.csv import read_written_csv
from cohortstats.study import Study
from tests.support import assert_same_rows, read_csv_folder, values

TEN_PATIENTS_CSV = """\
id,age,sex,dataset,cp,trestbps,chol,fbs,restecg,thalch,exang,oldpeak,slope,ca,thal,num
1,39,Female,site_a,non-anginal,120,200,FALSE,normal,180,FALSE,0,upsloping,0,normal,0
2,40, Male ,site_a,atypical angina,139,239,false,normal,170,FALSE,1.9,upsloping,,,0
3,49,Female,site_b,asymptomatic,0,180,,,160,FALSE,-0.5,,,NA,0
4,50,Male,site_b,non-anginal,140,240,yes,lv hypertrophy,0,FALSE,0.4,flat,1,normal,0
5,54,Male,site_a,asymptomatic,130,0,FALSE,normal,140,FALSE,,flat,0,fixed defect,1
6,55,Male,site_b,asymptomatic,,210,FALSE,normal,130, TRUE,2,flat,2,reversible defect,1
7,59,Male,site_a,typical angina,150,,TRUE,lv hypertrophy,,TRUE,1.5, ,,,2
8,60,Female,site_b,asymptomatic,160,300,FALSE,normal,120,true,2.5,downsloping,3,reversible defect,3
9,69,Male,site_a,asymptomatic,170,320,TRUE,lv hypertrophy,100,TRUE,3.1,downsloping,2,reversible defect,4
10,70,Female,site_b,non-anginal,125,260,FALSE,normal,150,FALSE,0.2,upsloping,0,normal,0
"""


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ten")
    (base_dir / "patients.csv").write_text(TEN_PATIENTS_CSV)
    main(["study", str(base_dir / "patients.csv"), str(base_dir / "report")])
    return base_dir / "report"


def read_exported_values(report_dir, table_name: str, *columns: str) -> dict:
    rows = read_csv_folder(report_dir / table_name)[list(columns)].itertuples(
        index=False
    )
    return {key: tuple(rest) for key, *rest in rows}


def test_profile_includes_na_in_missing_count_but_not_missing_pct(output):
    assert read_exported_values(
        output, "profile/columns", "column_name", "missing_count", "missing_pct"
    )["thal"] == (3, 20)
    types = read_exported_values(
        output, "profile/schema", "column_name", "inferred_type", "row_count"
    )
    assert [types[name] for name in ("chol", "oldpeak", "fbs")] == [
        ("int", 10),
        ("double", 10),
        ("string", 10),
    ]


def test_rounded_means_are_imputed_and_used_in_risk_scores(output):
    means = read_exported_values(output, "profile/fill_means", "variable", "fill_value")
    assert means == {
        "trestbps": (141.8,),
        "chol": (243.6,),
        "thalch": (143.8,),
        "oldpeak": (1.2,),
    }
    records = read_csv_folder(output / "13_full_transformed_data").sort_values("id")
    assert list(records.risk_score) == [0, 1, 3, 3, 4, 6, 6, 7, 9, 2]


def test_descriptive_stats_and_correlations(output):
    stats = read_exported_values(
        output, "01_descriptive_stats", "variable", "mean", "std_dev", "variance"
    )
    assert (stats["age"], stats["chol"]) == (
        (54.5, 10.55, 111.39),
        (243.62, 42.68, 1821.76),
    )
    correlations = read_exported_values(
        output,
        "04_target_correlations",
        "variable",
        "correlation",
        "strength",
        "direction",
    )
    assert correlations["age"] == (0.4894, "Moderate", "Positive")
    assert correlations["thalch"] == (-0.7612, "Strong", "Negative")


def test_t_tests(output):
    assert read_exported_values(
        output,
        "05_ttest_results",
        "variable",
        "mean_difference",
        "t_statistic",
        "p_value",
    ) == {
        "age": (9.8, -1.5873, 0.151114),
        "trestbps": (17.2, -2.0843, 0.070636),
        "chol": (39.64, -1.5877, 0.151025),
        "thalch": (-34, 3.32, 0.01054),
        "oldpeak": (1.66, -3.1393, 0.013819),
    }


def test_chi_square_tests(output):
    columns = "variable", "degrees_of_freedom", "chi2_statistic", "p_value", "cramers_v"
    assert read_exported_values(output, "06_chi_square_results", *columns) == {
        "sex": (1, 0.4167, 0.518605, 0.2041),
        "cp": (3, 6.8, 0.078553, 0.8246),
        "restecg": (1, 0, 1, 0),
        "slope": (3, 5.3333, 0.148954, 0.7303),
        "thal": (4, 8, 0.091578, 0.8944),
    }


def test_exported_tables_preserve_sort_order(output):
    levels = read_exported_values(
        output,
        "10_risk_level_distribution",
        "risk_level",
        "total_count",
        "disease_rate_pct",
    )
    assert list(levels.items()) == [
        ("Low", (3, 0)),
        ("Medium", (3, 33.33)),
        ("High", (4, 100)),
    ]
    assert list(read_exported_values(output, "08_risk_by_age_group", "age_group")) == [
        "40-49",
        "50-59",
        "60-69",
        "70+",
        "Under 40",
    ]


def test_rerun_overwrites_previous_report(spark, tmp_path):
    for patient_count in (10, 3):
        input_path = tmp_path / f"{patient_count}.csv"
        input_path.write_text(
            "\n".join(TEN_PATIENTS_CSV.splitlines()[: patient_count + 1])
        )
        report = run_study(spark, str(input_path), str(tmp_path / "report"), HEART)
    assert (
        report.cleaned.count()
        == len(read_csv_folder(tmp_path / "report" / "13_full_transformed_data"))
        == 3
    )
    assert (
        read_csv_folder(tmp_path / "report" / "09_risk_by_sex").total_count.sum() == 3
    )


def test_report_supports_custom_study_definition(spark):
    study = Study(
        key="person",
        site="clinic",
        sex="gender",
        fields=("years", "gender", "clinic", "glucose", "stage"),
        free_text=(),
        measurements={"years": "mean_years", "glucose": "mean_glucose"},
        severity_measurements=("glucose",),
        categories=("gender", "clinic"),
        tested_categories=("gender",),
        outcome_labels=("Well", "Diabetic"),
        cleaning=CleaningRules(
            numbers=("years", "glucose", "stage"), mean_filled=("glucose",)
        ),
        risk=RiskRules(
            grade="stage",
            outcome="diabetic",
            severities=("none", "any"),
            age="years",
            age_bands=Bands((65,), ("younger", "older"), null_label="unknown"),
            factors=(RiskFactor("glucose", at_least=7),),
            levels=Bands((1,), ("routine", "urgent")),
        ),
    )
    rows = [
        (1, 30, "f", "a", "5", 0),
        (2, 70, "m", "a", "9", 2),
        (3, None, "f", "b", "?", 0),
    ]
    raw_df = spark.createDataFrame(rows, study.columns)
    tables = {
        name: df.collect() for name, df in Report.of(raw_df, study).tables.items()
    }

    assert [tuple(row) for row in tables["10_risk_level_distribution"]] == [
        ("routine", 1, 0, 0),
        ("urgent", 2, 1, 50),
    ]
    assert [row.age_group for row in tables["08_risk_by_age_group"]] == [
        "older",
        "unknown",
        "younger",
    ]
    study_without_imputation = replace(
        study, cleaning=replace(study.cleaning, mean_filled=())
    )
    assert values(Report.of(raw_df, study_without_imputation).cleaned, "glucose") == [
        5,
        9,
        None,
    ]


def test_command_line_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "risk_by_sex" in capsys.readouterr().out
    main(
        [
            "run",
            "imputation_means",
            sample_dir,
            "--output",
            str(tmp_path / "a"),
            "--save",
            str(tmp_path / "b"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "a")), spark.read.parquet(str(tmp_path / "b"))
    )
    with pytest.raises(SystemExit):
        main(["run", "risk_by_sex", sample_dir, "--output", str(tmp_path / "c")])
