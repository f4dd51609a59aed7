"""The command line runs each job and chains them through their layers."""

from stockcast.plans.submit import main
from stockcast.sources.layers import read_layer


def test_jobs_chain_through_layers(spark, data_dir, scratch):
    landing = f"{data_dir}/sf0.001/sales_landing.parquet"
    main(["bronze", "--landing", landing, "--out", f"{scratch}/bronze"])
    main(["silver", "--bronze", f"{scratch}/bronze", "--out", f"{scratch}/silver", "--quarantine", f"{scratch}/bad"])
    main(["features", "--silver", f"{scratch}/silver", "--out", f"{scratch}/features"])
    main(["train", "--features", f"{scratch}/features", "--model", f"{scratch}/model",
          "--training", f"{scratch}/training", "--run-log", f"{scratch}/runs"])
    main(["risk", "--features", f"{scratch}/features", "--model", f"{scratch}/model",
          "--out", f"{scratch}/risk", "--csv", f"{scratch}/risk_csv"])
    bronze = read_layer(spark, f"{scratch}/bronze").count()
    assert bronze == spark.read.parquet(landing).count()
    assert read_layer(spark, f"{scratch}/silver").count() + read_layer(spark, f"{scratch}/bad").count() <= bronze
    assert [r.status for r in read_layer(spark, f"{scratch}/runs").collect()] == ["FINISHED"]
    assert read_layer(spark, f"{scratch}/risk").count() > 0
