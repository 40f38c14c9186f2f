"""Heart disease study configuration: columns, cleaning rules, clinical thresholds and dashboard labels."""

from cohortstats.functions.bands import Bands
from cohortstats.operators.cleaning import CleaningRules
from cohortstats.operators.stratification import RiskFactor, RiskRules
from cohortstats.operators.visits import Timeline
from cohortstats.study import Study

HEART = Study(
    key="id",
    site="dataset",
    sex="sex",
    fields=(
        "age",  # years
        "sex",
        "dataset",  # study site
        "cp",  # type of chest pain
        "trestbps",  # resting blood pressure
        "chol",  # serum cholesterol
        "fbs",  # high fasting blood sugar
        "restecg",  # resting electrocardiogram
        "thalch",  # peak heart rate in the exercise test
        "exang",  # exercise-induced angina
        "oldpeak",  # exercise-induced ST depression
        "slope",  # slope of the ST segment
        "ca",  # number of affected vessels
        "thal",  # thallium scan result
        "num",  # diagnosis grade, 0 for healthy
    ),
    free_text=("note",),
    measurements={
        "age": "avg_age",
        "trestbps": "avg_bp",
        "chol": "avg_cholesterol",
        "thalch": "avg_max_hr",
        "oldpeak": "avg_st_depression",
    },
    severity_measurements=("age", "trestbps", "chol"),
    categories=("sex", "dataset", "cp", "restecg", "slope", "thal"),
    tested_categories=("sex", "cp", "restecg", "slope", "thal"),
    outcome_labels=("No Disease", "Heart Disease"),
    cleaning=CleaningRules(
        numbers=("age", "trestbps", "chol", "thalch", "oldpeak", "ca", "num"),
        flags=("fbs", "exang"),
        categories=("sex", "dataset", "cp", "restecg", "slope", "thal"),
        zero_is_missing=("trestbps", "chol", "thalch"),
        mean_filled=("trestbps", "chol", "thalch", "oldpeak"),
        labels={"slope": "unknown", "thal": "unknown"},
        sentinels={"ca": -1.0},
    ),
    risk=RiskRules(
        grade="num",
        outcome="has_heart_disease",
        severities=("None", "Mild", "Moderate", "Severe"),
        age="age",
        age_bands=Bands(
            (40, 50, 60, 70),
            ("Under 40", "40-49", "50-59", "60-69", "70+"),
            null_label="70+",
        ),
        factors=(
            RiskFactor("age", at_least=55),
            RiskFactor("sex", equals="Male"),
            RiskFactor("cp", equals="asymptomatic", points=2),
            RiskFactor("trestbps", at_least=140),
            RiskFactor("chol", at_least=240),
            RiskFactor("fbs", equals=True),
            RiskFactor("exang", equals=True),
            RiskFactor("oldpeak", at_least=2),
        ),
        levels=Bands((2, 4), ("Low", "Medium", "High"), upper_inclusive=True),
    ),
)

# Patient, timestamp and visit columns used to order follow-up exams.
EXAMS = Timeline(person="id", time="exam_time", visit="exam_id")

# Histogram bin widths, in each measurement's units.
BIN_WIDTHS = {
    "age": 5.0,
    "trestbps": 10.0,
    "chol": 20.0,
    "thalch": 10.0,
    "oldpeak": 0.5,
}

# Diagnosis grades defined by the protocol. Any other value is a data entry error.
VALID_GRADES = (0, 1, 2, 3, 4)
