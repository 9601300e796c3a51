"""Start lists and numbering: hand-worked rows, and the laws that every start list keeps."""

import random

from pyspark.sql import functions as F

from heatsheet import catalog
from tests.season_builder import  race


def test_every_entry_has_one_lane(spark, sf_mid):
    sheet = catalog.heat_sheet(spark, sf_mid).cache()
    n = sheet.count()
    assert n > 10_000 and sheet.select("racemeetEventInstanceID", "swimmerID").distinct().count() == n
    race = ["racemeetEventInstanceID", "divisionID"]
    assert sheet.select(*race, "heat", "lane_number").distinct().count() == n
    heats = sheet.groupBy(*race, "heat").agg(F.count("*").alias("n"), F.max("seed_time").alias("slowest")).join(sheet.groupBy(*race).agg(F.max("heat").alias("last")), race)
    assert heats.where("heat < last AND n <> 8").count() == 0
    sheet.unpersist()
