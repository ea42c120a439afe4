"""Traffic alarms: the threshold by its definition, and odd values in new traffic."""

import pytest

from tessera.plans import traffic_alarms as job


def line(values, label):
    numbers = [str(v) for v in values] + ["0"] * (38 - len(values))
    return ",".join([numbers[0], "tcp", "http", "SF", *numbers[1:], label])


def write(path, lines):
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return path


def test_alarms_and_saved_model(spark, scratch):
    # Made-up connections; the last two features of normal traffic never change.
    usual = [line([i % 7, (i * i) % 11], "normal.") for i in range(250)]
    known = write(f"{scratch}/known.txt", usual + [line([500, 9], "flood."), "broken"])
    new = write(f"{scratch}/new.txt", [line([3, 9], "normal."), line([3, 9, 40], "probe."), line([900], "flood.")])
    report = {(r.part, r.label): (r.n, r.n_alarms) for r in job.traffic_alarm_report(
        spark, known, new, f"{scratch}/out").collect()}
    assert report.pop(("known", "normal."))[1] <= 2
    assert report == {("known", "flood."): (1, 1), ("new", "normal."): (1, 0), ("new", "probe."): (1, 1),
                      ("new", "flood."): (1, 1)}
    assert {r.label for r in spark.read.parquet(f"{scratch}/out/alarms").collect()} == {"probe.", "flood."}
    normal = spark.read.parquet(f"{scratch}/out/model/known").filter("label = 'normal.'")
    far = sorted(r.distance for r in job.traffic_distances(spark, normal, f"{scratch}/out/model").collect())
    threshold = spark.read.parquet(f"{scratch}/out/model/threshold").first()[0]
    assert threshold == min(d for d in far if sum(x > d for x in far) <= 2.5)


def test_nothing_to_learn_from(spark, scratch):
    with pytest.raises(ValueError, match="no connection"):
        job.learn_traffic(spark, write(f"{scratch}/known.txt", [line([1], "flood.")]), f"{scratch}/out")
