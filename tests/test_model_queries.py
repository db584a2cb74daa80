"""The linear models match a brute-force fit, and the boosted trees meet a holdout accuracy threshold."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from quadra.models.boosted_trees import Boosting
from quadra.operators.features import PANEL_FEATURES, DEFAULT_LAG_SPEC
from quadra.queries import features_sql, panels_sql, streams, training
from quadra.queries.features_sql import FINITE_MEASURES, temporal_split_sql
from quadra.schema import MEASURES
from tests.brute_force import (
    LinearModel,
    fit_elastic_net,
    mae,
    mape,
    absolute_percentage_errors,
)
from tests.support import assert_same_rows, run_sql_to_pandas

TOLERANCE = 1e-7

# Enough trees to meet the accuracy threshold. Longer boosting runs are covered by the model tests.
FEW_TREES = Boosting(max_trees=3)


@dataclass
class Sides:
    train: pd.DataFrame
    test: pd.DataFrame

    @classmethod
    def of(cls, data_dir: str, sql: str = features_sql.TEMPORAL_SPLIT) -> "Sides":
        rows = run_sql_to_pandas(sql, data_dir).sort_values(
            ["id", "date"], ignore_index=True
        )
        return cls(rows[rows.side == "train"], rows[rows.side == "test"])

    def assert_accurate(self, actual: pd.Series, predicted: pd.Series) -> None:
        assert np.isfinite(predicted).all()
        threshold = (
            0.6 * absolute_percentage_errors(actual, self.train.y.median()).median()
        )
        assert absolute_percentage_errors(actual, predicted).median() <= threshold


@pytest.fixture(params=["sample", "awkward"])
def plain_tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def complete_cases_sql(features_query: str) -> str:
    return temporal_split_sql(
        f"SELECT * RENAME (preco_m2 AS y) FROM ({features_query}) WHERE COLUMNS(*) IS NOT NULL"
    )


def check_predictions(
    result: pd.DataFrame, split: Sides, features, keys=("id", "date")
) -> None:
    result = result.sort_values(list(keys))
    test = split.test.sort_values(list(keys))
    for name in {*keys, "id", "date"}:
        assert list(result[name].astype(str)) == list(test[name].astype(str))
    np.testing.assert_allclose(result.y_true, test.y)
    np.testing.assert_allclose(
        result.y_pred_enet, LinearModel(split.train, features).predict(test), TOLERANCE
    )
    split.assert_accurate(result.y_true, result.y_pred_hgb)

    weight = (
        1
        if mape(result.y_true, result.y_pred_hgb)
        <= mape(result.y_true, result.y_pred_enet)
        else 0.6
    )
    np.testing.assert_allclose(
        result.y_pred_ens,
        weight * result.y_pred_hgb + (1 - weight) * result.y_pred_enet,
    )
    for name in result.columns[result.columns.str.startswith("APE_")]:
        predicted = result[f"y_pred_{name.split('_')[1]}"]
        np.testing.assert_allclose(
            result[name], absolute_percentage_errors(result.y_true, predicted)
        )


def test_train_and_evaluate(spark, tables):
    result = training.train_and_evaluate(spark, tables, FEW_TREES).toPandas()
    check_predictions(result, Sides.of(tables), PANEL_FEATURES)


def test_train_on_external_panel(spark, plain_tables):
    result = training.train_on_external_panel(spark, plain_tables, FEW_TREES).toPandas()
    features = [
        "preco",
        "area_m2",
        "quartos",
        "vagas",
        "andar",
        *DEFAULT_LAG_SPEC.names(features_sql.UNIT_MEASURES),
    ]
    check_predictions(
        result,
        Sides.of(plain_tables, temporal_split_sql(features_sql.TRAINING_MATRIX)),
        features,
        ["linha"],
    )


def test_past_only_training(spark, plain_tables):
    result = training.past_only_training(spark, plain_tables, FEW_TREES).toPandas()
    split = Sides.of(plain_tables, complete_cases_sql(features_sql.PAST_ONLY_FEATURES))
    check_predictions(result, split, DEFAULT_LAG_SPEC.names(MEASURES))


def test_listings_to_saved_model(spark, sample_dir):
    result = (
        training.listings_to_saved_model(spark, sample_dir, FEW_TREES)
        .toPandas()
        .set_index("modelo")
    )
    features_query = f"SELECT *, {features_sql.lags(MEASURES)} FROM ({panels_sql.SALE_PANEL}) {features_sql.SERIES_WINDOW}"
    split = Sides.of(sample_dir, complete_cases_sql(features_query))
    split_stats = (split.test.cutoff.iloc[0], len(split.train), len(split.test))
    assert set(zip(result.cutoff, result.n_train, result.n_test)) == {split_stats}

    actual = split.test.y
    predicted = LinearModel(split.train, PANEL_FEATURES).predict(split.test)
    assert result.MAPE_pct["ElasticNet"] == pytest.approx(mape(actual, predicted))
    assert result.median_APE_pct["ElasticNet"] == pytest.approx(
        absolute_percentage_errors(actual, predicted).median()
    )
    assert (
        result.median_APE_pct["HGB"]
        <= 0.6 * absolute_percentage_errors(actual, split.train.y.median()).median()
    )
    assert result.sort_values("rank").MAPE_pct.is_monotonic_increasing
    assert list(result.index[result.saved]) == [
        result.MAPE_pct[["HGB", "ElasticNet"]].idxmin()
    ]


def test_listing_appraisal(spark, sample_dir):
    # Use a single-leaf tree so the elastic net is selected, since its predictions can be computed independently.
    result = training.listing_appraisal(
        spark, sample_dir, Boosting(max_trees=1, max_depth=0)
    )
    features_query = f"WITH price_panel AS ({panels_sql.SALE_PANEL}) FROM ({features_sql.PAST_ONLY_FEATURES})"
    split = Sides.of(sample_dir, complete_cases_sql(features_query))
    panel = run_sql_to_pandas(features_query, sample_dir)
    forecasts = LinearModel(split.train, DEFAULT_LAG_SPEC.names(MEASURES)).predict(
        panel
    )
    panel = panel[["date", "id"]].assign(
        est_m2=np.where(panel.preco_m2_MA3.isna(), np.nan, forecasts)
    )

    listings_query = f"SELECT anuncio_id, bairro, date, id, preco, area_m2 FROM ({panels_sql.SALE_LISTINGS})"
    rows = run_sql_to_pandas(listings_query, sample_dir)
    rows = rows.assign(
        held_out=rows.date > split.test.cutoff.iloc[0], model_name="ElasticNet"
    ).merge(panel)
    rows["est_price"] = rows.est_m2.where(rows.est_m2 > 0) * rows.area_m2.where(
        rows.area_m2 > 0
    )
    rows["price_ratio"] = rows.preco.where(rows.preco > 0) / rows.est_price
    actual, expected = (
        table.sort_values(list(rows)[:6], ignore_index=True)
        for table in (result.toPandas(), rows)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-6)


def test_score_with_saved_model(spark, plain_tables):
    scores = training.score_with_saved_model(spark, plain_tables, FEW_TREES).toPandas()
    rows = run_sql_to_pandas(features_sql.TEMPORAL_FEATURES, plain_tables).merge(
        scores, how="outer", validate="1:1"
    )
    assert len(rows) == len(scores) and np.isfinite(rows.y_pred).all()
    assert (rows.n_imputed == rows[list(PANEL_FEATURES)].isna().sum(axis=1)).all()
    assert set(rows.model_name) in ({"HGB"}, {"ElasticNet"})
    split = Sides.of(plain_tables)
    test_scores = split.test.merge(scores)
    split.assert_accurate(test_scores.y, test_scores.y_pred)


def test_elastic_net_fit(spark, tables):
    train = Sides.of(tables).train
    model = LinearModel(train, PANEL_FEATURES)
    terms = zip(["intercept", *PANEL_FEATURES], [model.intercept, *model.weights])
    expected = [(*term, model.objective, len(train)) for term in terms]
    assert_same_rows(training.elastic_net_fit(spark, tables), expected, TOLERANCE)


def test_boosted_trees_fit(spark, plain_tables):
    result = training.boosted_trees_fit(spark, plain_tables, FEW_TREES).toPandas()
    split = Sides.of(plain_tables)
    expected = pd.concat([split.train, split.test])[["id", "date", "side", "y"]]
    assert_same_rows(
        result.drop(columns="y_pred").itertuples(index=False),
        expected.itertuples(index=False),
    )
    for _, subset in result.groupby("side"):
        split.assert_accurate(subset.y_true, subset.y_pred)


def test_rolling_origin_backtest(spark, tables):
    percentiles = (50, 60, 70, 80, 90)
    folds = [
        Sides.of(tables, temporal_split_sql(features_sql.COMPLETE_ROWS, pct))
        for pct in percentiles
    ]
    cutoffs = [fold.train.cutoff.iloc[0] for fold in folds]
    expected = []
    for pct, fold, cutoff, end in zip(
        percentiles, folds, cutoffs, [*cutoffs[1:], cutoffs[0].max]
    ):
        test = fold.test[fold.test.date <= end]
        predicted = LinearModel(fold.train, PANEL_FEATURES).predict(test)
        errors = (
            mape(test.y, predicted),
            mae(test.y, predicted),
            mape(test.y, test.preco_m2_L1),
        )
        expected.append((pct, cutoff, len(fold.train), len(test), *errors))
    assert_same_rows(
        training.rolling_origin_backtest(spark, tables), expected, TOLERANCE
    )


def load_validation_split(data_dir: str) -> Sides:
    train_query = f"SELECT * EXCLUDE (side, cutoff) FROM ({features_sql.TEMPORAL_SPLIT}) WHERE side = 'train'"
    return Sides.of(data_dir, temporal_split_sql(train_query))


def test_elastic_net_tuning(spark, tables):
    validation_split = load_validation_split(tables)
    trials = []
    for alpha in (0.001, 0.01, 0.1):
        for l1_ratio in (0.2, 0.5, 0.8):
            model = LinearModel(
                validation_split.train, PANEL_FEATURES, alpha=alpha, l1_ratio=l1_ratio
            )
            errors = [
                metric(validation_split.test.y, model.predict(validation_split.test))
                for metric in (mape, mae)
            ]
            trials.append(
                (
                    alpha,
                    l1_ratio,
                    len(validation_split.train),
                    len(validation_split.test),
                    model.objective,
                    *errors,
                )
            )
    best = min(trials, key=lambda trial: (trial[5], -trial[0], -trial[1]))
    assert_same_rows(
        training.elastic_net_tuning(spark, tables),
        [(*t, t is best) for t in trials],
        TOLERANCE,
    )


def test_boosted_trees_tuning(spark, plain_tables):
    trials = training.boosted_trees_tuning(spark, plain_tables, FEW_TREES).toPandas()
    validation_split = load_validation_split(plain_tables)
    assert trials.learning_rate.nunique() > 1 and trials.max_depth.nunique() > 1
    assert set(zip(trials.n_fit, trials.n_valid)) == {
        (len(validation_split.train), len(validation_split.test))
    }
    assert trials.n_trees.max() == FEW_TREES.max_trees
    assert list(trials.MAPE_pct[trials.is_best]) == [trials.MAPE_pct.min()]
    assert (
        trials.MAPE_pct.min()
        < mape(validation_split.test.y, validation_split.train.y.median()) / 2
    )


def test_per_series_models(spark, tables):
    split = Sides.of(tables)
    pooled = LinearModel(split.train, PANEL_FEATURES)
    expected = []
    for series_id, test in split.test.groupby("id"):
        train = split.train[split.train.id == series_id]
        series_preds = (
            LinearModel(train, PANEL_FEATURES, split.train).predict(test)
            if len(train) >= 24
            else [None] * len(test)
        )
        rows = zip(test.date, test.y, series_preds, pooled.predict(test))
        expected += [
            (int(series_id), day, len(train), *values) for day, *values in rows
        ]
    assert_same_rows(training.per_series_models(spark, tables), expected, TOLERANCE)


PRICED_ROWS_SQL = "SELECT id, date, preco_m2 AS y FROM price_panel WHERE isfinite(preco_m2) AND preco_m2 > 0"


def reference_forecasts(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "date"]).assign(z=np.log1p(rows.y))
    lagged = (
        pd.concat([rows.groupby("id").z.shift(lag) for lag in (0, 1, 2)], axis=1)
        .dropna()
        .to_numpy()
    )
    intercept, weights, _ = fit_elastic_net(lagged[:, 1:], lagged[:, 0])
    forecasts = []
    for series_id, history in rows.groupby("id"):
        log_prices = list(history.z)
        for horizon in range(1, 13) if len(log_prices) > 1 else ():
            log_prices.append(
                intercept + weights[0] * log_prices[-1] + weights[1] * log_prices[-2]
            )
            month = (pd.Period(history.date.iloc[-1], "M") + horizon).start_time.date()
            forecasts.append(
                (
                    int(series_id),
                    horizon,
                    month,
                    np.expm1(log_prices[-1]),
                    history.y.iloc[-1],
                )
            )
    return pd.DataFrame(
        forecasts, columns=["id", "horizon", "month", "y_pred", "last_price"]
    )


def test_recursive_forecast(spark, tables):
    expected = reference_forecasts(run_sql_to_pandas(PRICED_ROWS_SQL, tables)).drop(
        columns="last_price"
    )
    assert_same_rows(
        training.recursive_forecast(spark, tables),
        expected.itertuples(index=False),
        TOLERANCE,
    )


def test_forecast_backtest(spark, tables):
    split = Sides.of(tables, temporal_split_sql(PRICED_ROWS_SQL))
    actuals = split.test.assign(month=[day.replace(day=1) for day in split.test.date])
    joined = reference_forecasts(split.train).merge(
        actuals.drop_duplicates(["id", "month"], keep="last")
    )
    expected = [
        (
            horizon,
            len(rows),
            mape(rows.y, rows.y_pred),
            mae(rows.y, rows.y_pred),
            mape(rows.y, rows.last_price),
        )
        for horizon, rows in joined.groupby("horizon")
    ]
    assert_same_rows(training.forecast_backtest(spark, tables), expected, TOLERANCE)


def test_feature_importance(spark, plain_tables):
    result = (
        training.feature_importance(spark, plain_tables, FEW_TREES)
        .toPandas()
        .set_index("feature")
    )
    split = Sides.of(plain_tables)
    model = LinearModel(split.train, PANEL_FEATURES)
    assert set(result.index) == {*PANEL_FEATURES, "none"} and set(result.n_test) == {
        len(split.test)
    }
    for name in result.index:
        predicted = model.predict(split.test.assign(**{name: np.nan}))
        assert result.MAPE_enet_pct[name] == pytest.approx(
            mape(split.test.y, predicted)
        )
    for model_type in ("enet", "hgb"):
        errors = result[f"MAPE_{model_type}_pct"]
        np.testing.assert_array_equal(
            result[f"rise_{model_type}"], errors - errors["none"]
        )
    assert result.rise_hgb.abs().idxmax().startswith("preco_m2")
    assert all(
        result.rise_enet[name] == 0
        for name, w in zip(PANEL_FEATURES, model.weights)
        if w == 0
    )


def test_stream_scoring(spark, tables):
    panel = run_sql_to_pandas(f"{features_sql.FINITE_PANEL} ORDER BY date", tables)
    updates = run_sql_to_pandas(
        f"SELECT DISTINCT update_no, id, date, {FINITE_MEASURES} FROM panel_updates",
        tables,
    )
    rows = updates.to_dict("records")
    for row in rows:
        history = panel[(panel.id == row["id"]) & (panel.date < row["date"])].tail(2)
        for name in MEASURES:
            lag2, lag1 = [np.nan, np.nan, *history[name]][-2:]
            row |= {
                f"{name}_L1": lag1,
                f"{name}_L2": lag2,
                f"{name}_MA3": pd.Series([lag2, lag1, row[name]]).mean(),
            }
    rows = pd.DataFrame(rows)
    predicted = LinearModel(Sides.of(tables).train, PANEL_FEATURES).predict(rows)
    expected = zip(
        rows.update_no,
        rows.id,
        rows.date,
        rows[list(PANEL_FEATURES)].isna().sum(axis=1),
        predicted,
    )
    assert_same_rows(streams.stream_scoring(spark, tables), expected, TOLERANCE)
