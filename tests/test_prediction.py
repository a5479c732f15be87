"""The prediction model against an exact least-squares fit computed with numpy."""

import numpy as np

from careflow.operators.prediction import FEATURES, fit_meld_model, meld_score_prediction


def test_coefficients_match_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform([0.2, 0.8, 0.4], [8.0, 3.0, 5.0], size=(400, 3))
    y = 6.0 + x @ np.array([1.5, 4.0, 2.5]) + rng.normal(0, 0.3, 400)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "subject_id long, bilirubin_value double, inr_value double, "
                                     "creatinine_value double, meld_score double")
    model = fit_meld_model(df)
    design = np.column_stack([np.ones(400), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose([model.intercept, *model.coefficients], beta, atol=1e-6)
    out = meld_score_prediction(df.withColumn("charttime", df.subject_id.cast("timestamp")), model)
    r = out.orderBy("subject_id").first()
    assert np.isclose(r.predicted_meld_score, beta[0] + np.dot(beta[1:], x[0]))
    assert set(FEATURES) <= set(out.columns)
