"""The prediction chain on the shared tables against pandas and numpy."""

import numpy as np
import pandas as pd
import pytest

from smogmap.operators import features as feat
from smogmap.operators import models
from smogmap.plans import jobs
from smogmap.sources.tables import Tables


@pytest.fixture(scope="module")
def chain(spark, sf001):
    t = Tables(spark, sf001)
    obs, minutes = jobs._feature_inputs(t)
    blocks = feat.oversample_hourly(minutes, obs)
    f = feat.feature_table(obs, blocks)
    return t, obs.toPandas(), blocks.toPandas(), f.toPandas(), f


def test_feature_table_matches_pandas(chain):
    t, obs, blocks, got, _ = chain
    cols = feat.FEATURE_COLUMNS
    expected = []
    for sim, o in obs.groupby("sim_id"):
        o = o.sort_values("ts").reset_index(drop=True)
        b = blocks[blocks.sim_id == sim].set_index("block")
        o["nox"] = [b.nox.get(j, np.nan) for j in range(len(o))]
        o["pmx"] = [b.pmx.get(j, np.nan) for j in range(len(o))]
        o["vehicles"] = o["vehicles"].astype(float)
        for target in feat.FILLED_TARGETS:
            o[f"filled_{target}"] = o[target].isna()
        filled = o.set_index("ts")[cols].astype(float).interpolate(method="time")
        o[cols] = filled.to_numpy()
        expected.append(o.dropna(subset=cols))
    exp = pd.concat(expected)
    g = got.sort_values(["sim_id", "ts"]).reset_index(drop=True)
    e = exp.sort_values(["sim_id", "ts"]).reset_index(drop=True)
    assert len(g) == len(e) > 0
    assert (g.ts.to_numpy() == e.ts.to_numpy()).all()
    for c in cols:
        assert np.allclose(g[c].to_numpy(float), e[c].to_numpy(float), rtol=1e-9, atol=1e-9), c
    for target in feat.FILLED_TARGETS:
        assert (g[f"filled_{target}"].to_numpy() == e[f"filled_{target}"].to_numpy()).all()


def test_cut_and_linear_predictions_match_numpy(spark, chain):
    t, _, _, fp, f = chain
    scen = t.scenarios.toPandas()
    cut = feat.train_test_cut(f, t.scenarios).toPandas().set_index("sim_id")
    for sim, rows in fp.groupby("sim_id"):
        end = pd.Timestamp(scen.set_index("sim_id").end_date[sim])
        delta = (rows.ts - end).dt.total_seconds()
        order = np.lexsort((-delta.to_numpy(), np.abs(delta.to_numpy())))
        expected_cut = rows.ts.iloc[order[0]].normalize()
        assert cut.cut[sim] == expected_cut
        assert cut.n_train[sim] == (rows.ts < expected_cut).sum()
    pred = models.linear_prediction(f, feat.train_test_cut(f, t.scenarios), t.scenarios).toPandas()
    for (sim, target), p in pred.groupby(["sim_id", "target"]):
        s = scen.set_index("sim_id").loc[sim]
        names = [k.lower() for k in s.input_keys] + ["vehicles", "nox" if target == "no2" else "pmx"]
        rows = fp[fp.sim_id == sim].sort_values("ts")
        train = rows[rows.ts < cut.cut[sim]]
        x = train[names].to_numpy(float)
        y = train[target].to_numpy(float)
        xm, ym = x.mean(0), y.mean()
        beta = np.linalg.lstsq(x - xm, y - ym, rcond=None)[0]
        test = rows[rows.ts >= cut.cut[sim]]
        ref = ym + (test[names].to_numpy(float) - xm) @ beta
        mine = p.sort_values("ts").predicted.to_numpy()
        assert np.allclose(mine, ref, rtol=1e-6, atol=1e-6)
