"""Jobs over saved models and fits, held against each other and against NumPy."""

import os

import numpy as np
import pytest

from gaussfit.operators import models as saved
from gaussfit.plans import curation, fitting, scoring
from gaussfit.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def clean(spark, folder):
    return curation.clean_points(spark, folder).toPandas()


def test_truncated_predictions_stay_near_the_full_ones(spark, folder):
    full = {r.query_id: r.prediction for r in scoring.score_query_points(spark, folder).collect() if r.prediction is not None}
    short = {r.query_id: r.prediction for r in scoring.predict_truncated(spark, folder).collect()}
    mass = max(sum(map(abs, r.coefficients)) for r in saved.valid_models(Tables(spark, folder).saved_models).collect())
    assert full.keys() == short.keys() and all(abs(full[q] - p) <= 1e-12 * mass for q, p in short.items())


def test_features_and_sketches_of_curated_points(spark, folder, clean):
    made = {r.point_id: (*r.features, r.label) for r in fitting.assemble_features(spark, folder).collect()}
    assert made == {r.point_id: (r.x, r.y, r.z) for r in clean.itertuples()}
    places = clean.groupby("surface_id").apply(lambda g: len(set(zip(g.x, g.y))), include_groups=False)
    for r in curation.approx_distinct_locations(spark, folder).collect():
        assert abs(r.approx_locations - places[r.surface_id]) <= 0.1 * places[r.surface_id]
    heights = clean.groupby("surface_id").z
    for r in curation.approx_z_quantiles(spark, folder).collect():
        z = heights.get_group(r.surface_id)
        assert all((z < q).mean() - 0.02 <= share <= (z <= q).mean() + 0.02 for q, share in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)))


def test_fitted_weights_leave_residuals_orthogonal_to_all_units(spark, folder, clean):
    units = fitting.rbf_fit(spark, folder).toPandas()
    own = clean[clean.surface_id == clean.surface_id.value_counts().index[0]]
    offsets = [own[c].to_numpy()[:, None] - units[f"center_{c}"].to_numpy() for c in "xy"]
    activations = np.exp(-(offsets[0] ** 2 + offsets[1] ** 2) / units.sigma.to_numpy() ** 2)
    residual = own.z.to_numpy() - activations @ units.weight.to_numpy()
    assert len(units) <= 200 and np.abs(activations.T @ residual).max() <= 1e-5 * np.abs(activations.T @ own.z.to_numpy()).max()
