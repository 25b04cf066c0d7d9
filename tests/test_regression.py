"""Tests for the regression engine on a hand-computed linear fit and degenerate design matrices."""

import math

import numpy as np
import pyarrow as pa
import pytest

from countylens.regression import inference, tails
from countylens.regression.covariance import classical, hc3
from countylens.regression.design import Factor, Model, build_design_matrix
from countylens.regression.fixed_effects import fit_fixed_effects
from countylens.regression.huber import fit_huber
from countylens.regression.ols import fit_ols
from countylens.regression.resampling import bootstrap_coefficients, cross_validate
from tests import brute_force
from tests.brute_force import Ols, dummy_encode
from tests.support import assert_same_rows, to_tuples

SIMPLE_MODEL = Model("y", {"x": "x"})
FACTOR_MODEL = Model("y", {"x": "x", "z": "z"}, [Factor("kind", base="a")])


@pytest.fixture
def table(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns))


@pytest.fixture
def data():
    rng = np.random.default_rng(4)
    x, z = rng.normal(3, 1, (2, 60))
    return {
        "y": 1 + x + rng.standard_t(2, 60),
        "x": x,
        "z": z,
        "kind": rng.choice(["a", "b", "it's"], 60),
    }


def fit_reference_ols(data):
    return Ols(
        data["y"],
        {"x": data["x"], "z": data["z"], **dummy_encode(data["kind"], base="a")},
    )


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(
            lambda data: {"z": np.full(60, math.log(3))}, id="constant column"
        ),
        pytest.param(lambda data: {"z": np.zeros(60)}, id="column of zeros"),
        pytest.param(lambda data: {"z": 0.1 * data["x"]}, id="collinear columns"),
        pytest.param(
            lambda data: {"z": 24.0 + 36 * (data["kind"] == "b")},
            id="column set by the category",
        ),
        pytest.param(
            lambda data: {"kind": np.where(data["kind"] == "a", "A", data["kind"])},
            id="no base level",
        ),
    ],
)
def test_rank_deficient_design_uses_minimum_norm_solution(table, data, change):
    data |= change(data)
    fit = fit_ols(table(**data), FACTOR_MODEL)
    expected = fit_reference_ols(data)
    assert (fit.terms, fit.rank, fit.full_rank) == (expected.terms, expected.k, False)
    assert fit.coef == pytest.approx(expected.coef, abs=1e-9)
    assert classical(fit).matrix == pytest.approx(expected.classical(), abs=1e-9)
    assert hc3(fit).matrix == pytest.approx(expected.hc3(), abs=1e-9)
    vif_rows = [
        (term, None if math.isnan(vif) else vif)
        for term, vif in inference.variance_inflation(fit)
    ]
    assert_same_rows(vif_rows, expected.inflation_rows())
    assert math.isnan(inference.condition_number(fit))
    assert math.isnan(inference.wald_test(fit, classical(fit)).p)
    assert fit_huber(fit) is None


def test_ols_is_numerically_stable_under_scaling_and_offsets(table, data):
    fit = fit_ols(
        table(**data | {"x": data["x"] + 1e7, "z": data["z"] * 1e-12}), FACTOR_MODEL
    )
    assert fit.coef[1:] * [1, 1e-12, 1, 1] == pytest.approx(
        fit_reference_ols(data).coef[1:], rel=1e-6
    )


def test_hc3_is_undefined_with_a_singleton_level(table, data):
    fit = fit_ols(table(**data | {"kind": ["lone", *data["kind"][1:]]}), FACTOR_MODEL)
    rows = to_tuples(inference.coefficient_table(fit, hc3(fit)))
    assert all(row[1] is not None and row[2:] == (None,) * 5 for row in rows)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_coefficient_table_is_empty_with_too_few_rows(table, count):
    fit = fit_ols(
        table(x=[1.0, 2.0], y=[3.0, 5.0]).filter(f"x <= {count}"), SIMPLE_MODEL
    )
    assert fit.n == count
    assert to_tuples(inference.coefficient_table(fit, hc3(fit))) == []


def test_ols_with_many_numeric_terms_and_three_factors(table):
    rng = np.random.default_rng(5)
    numeric = {f"x{i}": rng.normal(i, 1, 200) for i in range(14)}
    categorical = {name: rng.choice(list("pqrs"), 200) for name in ("f", "g", "h")}
    label = rng.normal(0, 1, 200)
    model = Model(
        "y",
        {name: name for name in numeric},
        [Factor(name, name) for name in categorical],
    )
    fit = fit_ols(table(y=label, at=range(200), **numeric, **categorical), model)
    dummies = {
        term: column
        for name, levels in categorical.items()
        for term, column in dummy_encode(levels, name).items()
    }
    expected = Ols(label, numeric | dummies)
    assert_same_rows(
        inference.coefficient_table(fit, hc3(fit)),
        expected.coefficient_rows(robust=True),
    )
    expected_residual_rows = zip(
        range(200), expected.fitted, expected.residual, expected.leverage
    )
    assert_same_rows(fit.residuals("at", leverage=True), expected_residual_rows)


def test_design_matrix_reports_terms_and_dropped_row_count(table):
    design = build_design_matrix(
        table(y=[1, 2, None, 4], x=[5] * 4, z=[6] * 4, kind=["a", "b", "unused", None]),
        FACTOR_MODEL,
    )
    assert (design.terms, design.dropped) == (["intercept", "x", "z", "b"], 2)
    assert_same_rows(
        design.rows, [(1.0, [1.0, 5.0, 6.0, 0.0]), (2.0, [1.0, 5.0, 6.0, 1.0])]
    )


@pytest.mark.parametrize("df", [1, 7, 10_000, 10_001, 10**6])
def test_student_t_critical_values_and_p_values(spark, df):
    assert tails.critical_value(spark, 0.95, df) == pytest.approx(
        brute_force.t_critical(df), rel=1e-8
    )
    assert tails.t_two_sided_p_value(spark, -12.0, df) == pytest.approx(
        brute_force.f_sf(144.0, 1, df), rel=1e-7, abs=0
    )
    assert tails.t_two_sided_p_value(spark, 0.0, df) == 1.0


def test_t_p_value_converges_to_normal_for_large_degrees_of_freedom(spark):
    assert tails.t_two_sided_p_value(spark, 3.0, 10**12) == pytest.approx(
        tails.normal_two_sided_p_value(3.0)
    )
    assert tails.t_two_sided_p_value(spark, 3.0, 10**10) == pytest.approx(
        tails.t_two_sided_p_value(spark, 3.0, 10**10 + 1), rel=1e-5
    )


def test_huber_with_gross_outliers_in_one_level(table, data):
    data["y"][np.flatnonzero(data["kind"] == "b")[:5]] += 1000
    expected_coef, expected_threshold = brute_force.huber(fit_reference_ols(data))
    huber_fit = fit_huber(fit_ols(table(**data), FACTOR_MODEL))
    assert (*huber_fit.coef, huber_fit.threshold) == pytest.approx(
        (*expected_coef, expected_threshold), rel=1e-4
    )


def test_bootstrap_draws_do_not_depend_on_partitioning(table, data, many_tasks):
    first_draws, second_draws = (
        bootstrap_coefficients(
            fit_ols(table(**data).repartition(num_partitions), FACTOR_MODEL), 21
        )
        for num_partitions in (1, 5)
    )
    assert first_draws.shape == (21, 5)
    assert first_draws == pytest.approx(second_draws)


@pytest.mark.parametrize("copies", [32, 33])
def test_duplicate_rows_are_resampled_independently(table, data, copies):
    fit = fit_ols(
        table(**{name: np.repeat(values, copies) for name, values in data.items()}),
        FACTOR_MODEL,
    )
    assert bootstrap_coefficients(fit, 1000).std(axis=0) == pytest.approx(
        hc3(fit).std_err, rel=0.1
    )


def test_level_unseen_in_training_has_no_effect(table):
    df = table(y=[1.0, 1.0, 1.0, 9.0], kind=["a", "a", "a", "new"], fold=[0, 0, 1, 1])
    scores = cross_validate(df, Model("y", {}, [Factor("kind", base="a")]), "fold")
    assert_same_rows(scores, [(0, 2, 2, 0.0, 0.0, None), (1, 2, 2, 32**0.5, 4.0, -1.0)])


def fixed_effect_dummies(f_levels, g_levels):
    return dummy_encode(f_levels.astype(str), "f") | dummy_encode(
        g_levels.astype(str), "g"
    )


def test_fixed_effects_on_a_long_chain_of_levels(table):
    rng = np.random.default_rng(6)
    row_index = np.arange(120)
    f_levels = row_index // 6
    g_levels = (row_index + 3) // 6
    x, z, y = rng.normal(0, 1, (3, 120)) + np.outer(
        [1, -1, 2], f_levels - 0.8 * g_levels + np.sin(g_levels)
    )
    expected = Ols(y, {"x": x, "z": z, **fixed_effect_dummies(f_levels, g_levels)})
    fit = fit_fixed_effects(
        table(y=y, x=x, z=z, f=f_levels, g=g_levels),
        Model("y", FACTOR_MODEL.numeric),
        ["f"],
        ["g"],
    )
    assert fit.coef == pytest.approx(expected.coef[1:3], rel=1e-4)


@pytest.mark.parametrize("absorbed", ["ln(3)", "sqrt(f) + 2 * g"])
def test_term_absorbed_by_fixed_effects_has_nan_coefficient(table, data, absorbed):
    f_levels, g_levels = np.random.default_rng(7).integers(0, 6, (2, 60))
    expected = Ols(
        data["y"], {"x": data["x"], **fixed_effect_dummies(f_levels, g_levels)}
    )
    fit = fit_fixed_effects(
        table(**data, f=f_levels, g=g_levels),
        Model("y", {"x": "x", "z": absorbed}),
        ["f"],
        ["g"],
    )
    assert fit.coef == pytest.approx([expected.coef[1], math.nan], nan_ok=True)


def test_high_cardinality_factor_with_a_second_factor(table):
    rng = np.random.default_rng(8)
    kind = np.char.mod("k%04d", np.arange(5010) % 1002)
    side = rng.choice(["l", "m", "r"], 5010)
    x, y = rng.normal(size=(2, 5010))
    df = table(x=x, y=y, kind=kind, side=side)
    model = Model("y", {"x": "x"}, [Factor("kind"), Factor("side")])
    design = np.column_stack(
        [
            x * 0 + 1,
            x,
            *(levels[:, None] == np.unique(levels)[1:] for levels in (kind, side)),
        ]
    )
    pseudoinverse = np.linalg.solve(design.T @ design, design.T)
    scaled_residuals = (y - design @ (pseudoinverse @ y)) / (
        1 - (design * pseudoinverse.T).sum(axis=1)
    )

    fit = fit_ols(df, model)
    assert fit.coef == pytest.approx(pseudoinverse @ y, abs=1e-8)
    assert hc3(fit).std_err == pytest.approx(
        np.linalg.norm(pseudoinverse * scaled_residuals, axis=1)
    )
    assert bootstrap_coefficients(fit, resamples=3).shape == (3, 1005)
    features = build_design_matrix(df, model).rows.orderBy("label").first().features
    assert features == design[y.argmin()].tolist()
