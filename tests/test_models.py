"""Model jobs: closed forms against SQL, and the laws of training and scoring."""

from __future__ import annotations

import pytest
from bidscore.plans import training as T
from tests.compare import assert_same, duck


def test_forest_closed_form(spark, small_dir):
    assert_same(T.forest_fit_closed_form(spark, small_dir), small_dir, T.FOREST_FIT_CLOSED_FORM_SQL)


def test_logistic_closed_form(spark, small_dir):
    got = T.logistic_fit_closed_form(spark, small_dir).first()
    want = duck(small_dir).sql(T.LOGISTIC_FIT_CLOSED_FORM_SQL).fetchall()[0]
    assert got["intercept"] == pytest.approx(want[0], abs=5e-5)
    assert got["coefficient"] == pytest.approx(want[1], abs=5e-5)


def test_assemble_features(spark, odd_dir):
    assert_same(T.assemble_features(spark, odd_dir), odd_dir, T.ASSEMBLE_FEATURES_SQL)


def _check_result_row(r, test_rows):
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["test_rows"] == test_rows
    assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / r["test_rows"])


@pytest.fixture(scope="module")
def test_side_rows(small_dir):
    from bidscore.plans import sql_text as S
    return duck(small_dir).sql(
        f"SELECT count(*) FROM bid_requests WHERE label IS NOT NULL AND {S.split_side()} = 'test'").fetchall()[0][0]


def test_train_forest(spark, small_dir, test_side_rows, tmp_path):
    r = T.train_forest(spark, small_dir, models_root=str(tmp_path / "m"), log_path=str(tmp_path / "log")).first()
    _check_result_row(r, test_side_rows)
    assert r["model"] == "random_forest" and r["auc"] > 0.6
    log = spark.read.parquet(str(tmp_path / "log"))
    assert log.count() == 1


def test_train_logistic(spark, small_dir, test_side_rows, tmp_path):
    r = T.train_logistic(spark, small_dir, models_root=str(tmp_path / "m"), log_path=str(tmp_path / "log"),
                         predictions_dir=str(tmp_path / "pred")).first()
    _check_result_row(r, test_side_rows)
    assert r["auc"] > 0.55
    preds = spark.read.csv(str(tmp_path / "pred"), header=True)
    assert preds.columns == ["label", "prediction"] and preds.count() == test_side_rows


def test_logistic_grid_laws(spark, tiny_dir, tmp_path):
    out = T.logistic_grid_search(spark, tiny_dir, log_path=str(tmp_path / "log")).collect()
    assert len(out) == 12 and len({r["test_rows"] for r in out}) == 1
    by_fit = {}
    for r in out:
        by_fit.setdefault((r["max_iter"], r["reg_param"]), []).append(r)
    for rows in by_fit.values():
        assert len({r["auc"] for r in rows}) == 1
        rows.sort(key=lambda r: r["threshold"])
        clicks = [r["tp"] + r["fp"] for r in rows]
        assert clicks == sorted(clicks, reverse=True)


def test_forest_grid_small(spark, tiny_dir, tmp_path):
    grid = {"impurity": ["entropy"], "max_depth": [3, 4], "num_trees": [5], "max_bins": [16]}
    out = T.forest_grid_search(spark, tiny_dir, grid=grid, log_path=str(tmp_path / "log")).collect()
    assert len(out) == 2 and len({r["test_rows"] for r in out}) == 1
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2


def test_cli_usage_errors():
    from bidscore import cli
    with pytest.raises(SystemExit):
        cli.parse_args([])
    with pytest.raises(SystemExit):
        cli.parse_args(["train", "a.json", "--models", "m"])
    args = cli.parse_args(["predict", "a.json", "b.json", "--models", "m", "--output", "o"])
    assert args.files == ["a.json", "b.json"] and args.name is None


def test_cli_train_and_predict_on_json_files(spark, small_dir, tmp_path):
    import pyarrow.parquet as pq

    from bidscore import cli
    lines = pq.read_table(f"{small_dir}/request_log_lines.parquet").to_pylist()
    paths = {}
    for kind in ("train", "score"):
        path = tmp_path / f"{kind}.json"
        with open(path, "w", encoding="utf-8") as f:
            for r in lines:
                if r["file_name"].startswith(f"landing/{kind}/"):
                    f.write(r["line"].replace("\n", " ") + "\n")
        paths[kind] = str(path)
    models = str(tmp_path / "models")
    assert cli.main(["train", paths["train"], "--name", "cliForest", "--models", models]) == 0
    out = str(tmp_path / "out")
    assert cli.main(["predict", paths["score"], "--name", "cliForest", "--models", models, "--output", out]) == 0
    scored = spark.read.option("header", True).csv(out)
    assert scored.count() > 0 and scored.columns[0] == "label"


def test_forest_without_the_leaking_slot(spark, small_dir, tmp_path):
    from bidscore import schema
    from bidscore.operators import models as MD
    slots = [s for s in schema.FEATURE_SLOTS if s != "type"]
    requests = spark.read.parquet(f"{small_dir}/bid_requests.parquet")
    r = T.train_forest_on(requests, MD.ForestParams(num_trees=10, max_depth=5), None, str(tmp_path / "m"),
                          str(tmp_path / "log"), features=MD.FeatureSpec(slots=slots)).first()
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["test_rows"]
    logged = spark.read.parquet(str(tmp_path / "log")).first()
    assert logged["features"] == ",".join(slots)


def test_evaluate_empty_holdout(spark):
    empty = spark.createDataFrame([], "request_id bigint, label int, prediction double, probability double")
    r = T.evaluate_scored(empty)
    assert r["test_rows"] == 0 and r["auc"] is None and r["accuracy"] is None
