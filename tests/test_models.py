"""Model invariants: rows kept, error identity, ranges, save and reload, flag shares."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from table_checks import assert_same_rows, data_dir, duck
from welldeck.models import regression
from welldeck.plans import  pumps, wells


def test_failure_predictions_laws(spark, tmp_path):
    models = pumps.PumpModels(spark, data_dir("sf0.01"), str(tmp_path))
    mart = models.predictions().toPandas()
    complete = models.training_rows().count()
    assert len(mart) == complete
    assert mart.risk_score.between(0, 1).all()
    assert abs(mart.is_anomaly_iso.mean() - 0.05) <= 0.01
    assert mart[mart.failed_within_48h == 1].risk_score.mean() > \
        mart[mart.failed_within_48h == 0].risk_score.mean()
    scored = pumps.score_new_pump_readings(spark, data_dir("sf0.01"), str(tmp_path)).toPandas()
    assert scored.risk_score.between(0, 1).all()
    first = mart.drop_duplicates("id").set_index("id")
    joined = scored.set_index("id").join(first[["anomaly_score", "risk_score"]], rsuffix="_mart")
    assert (joined.anomaly_score == joined.anomaly_score_mart).all()
    assert np.allclose(joined.risk_score, joined.risk_score_mart)


def test_pump_forests_are_saved_and_loaded_as_a_pair(spark, tmp_path, monkeypatch):
    source, store = data_dir("sf0.001"), str(tmp_path)
    first = pumps.score_new_pump_readings(spark, source, store).toPandas().sort_values("id", ignore_index=True)
    models = pumps.PumpModels(spark, source, store, seed=7)

    def stops(*args):
        raise RuntimeError("no executor left")

    with monkeypatch.context() as m:  # the run stops after it has saved one of its forests
        m.setattr(pumps.regression, "save", stops)
        with pytest.raises(RuntimeError):
            models.predictions()
    again = pumps.score_new_pump_readings(spark, source, store).toPandas().sort_values("id", ignore_index=True)
    assert again.equals(first)
