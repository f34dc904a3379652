"""Learning tasks judged on held-out calls against simple baselines."""

import numpy as np
import pandas as pd
import pytest

from quaywatch.operators.boards import board_entries
from quaywatch.operators.features import departure_features
from quaywatch.plans import learning
from quaywatch.sources.tables import read_log


def auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    y = np.asarray(labels)
    pos, neg = y.sum(), len(y) - y.sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def data(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return folder, departure_features(board_entries(read_log(spark, folder))).toPandas()


def test_forecast_beats_early_delay_and_station_median(spark, data):
    folder, feats = data
    pred = learning.departure_delay_forecast(spark, folder).toPandas()
    test = feats[~feats.is_train].merge(pred, on=["station_id", "vehicle", "sched_time"])
    assert len(test) == (~feats.is_train).sum()
    mae = np.abs(test.predicted_delay - test.final_delay).mean()
    early = np.abs(test.early_delay - test.final_delay).mean()
    medians = feats[feats.is_train].groupby("station_id").final_delay.median()
    med = np.abs(test.station_id.map(medians).fillna(feats[feats.is_train].final_delay.median())
                 - test.final_delay).mean()
    assert mae <= 0.9 * early and mae <= med


def test_classifier_ranks_at_least_as_well_as_early_delay(spark, data):
    folder, feats = data
    prob = learning.late_departure_classifier(spark, folder).toPandas()
    test = feats[~feats.is_train].merge(prob, on=["station_id", "vehicle", "sched_time"])
    y = (test.final_delay >= 300).astype(int)
    assert test.probability.between(0, 1).all()
    assert auc(y, test.probability) >= max(0.75, auc(y, test.early_delay) - 1e-12)


def test_clusters_cover_every_station(spark, data):
    folder, _ = data
    out = learning.station_delay_clusters(spark, folder).toPandas()
    assert out.station_id.is_unique and out.cluster.between(0, 3).all()
    assert out.hourly_profile.map(len).eq(24).all()
