"""The worked example: five complaints, five fuel rows and four stations give six known tables."""

import pytest

from motorstar.operators.cleaning import clean
from motorstar.operators.projection import prepare
from motorstar.plans import star
from motorstar.presets import (
    CLEAN_RULES, PREPARE_COMPLAINTS, PREPARE_FUEL_ECONOMY, PREPARE_STATIONS,
)
from tests.helpers import rows

COMPLAINTS = [  # positions 1, 3, 4, 5, 9, 10, 11, 12, 13 as in a complaint line
    ("1", "1", " acme ", "roadster", "2020", "1", "0", "brakes", "Austin", "tx"),
    ("2", "1", "ACME", "ROADSTER", "2020", None, "1", "BRAKES", "AUSTIN", "TX"),
    ("3", "2", "ACME", "ROADSTER", "2020", "2", "0", "ENGINE", None, "TX"),
    ("4", "3", "Zenith", "Van", "abc", "x", "0", "engine", "Reno", "NV"),
    ("5", None, "Zenith", "Van", "2021", "0", "0", "none", "Reno", None),
]
FUEL = [
    ("Acme", "Roadster", "2020", "Regular", "20", "30", "24", "300", "2000"),
    ("Acme", "Roadster", "2020", "Regular", "20", "30", "24", "300", "2000"),
    ("ACME", "Roadster", "2020", "regular", "23", "32", None, "-1", "1800"),
    ("Mira", "One", "2022", "Electricity", "120", "100", "110", "0", "600"),
    ("Mira", "Two", "2022", "Regular", "10", "10", "-1", "500", "3000"),
]
STATIONS = [
    ("Depot", "ELEC", "Austin", "TX", "E", "30.0", "-97.0"),
    ("depot", "elec", "austin", "tx", "e", "30.0", "-97.0"),
    (None, "ELEC", "Austin", "TX", "E", "33.0", "-100.0"),
    ("Yard", "CNG", None, "TX", "E", "bad", None),
]


@pytest.fixture(scope="module")
def model(spark):
    complaints = spark.createDataFrame(
        COMPLAINTS, "`0` string, `1` string, `3` string, `4` string, `5` string, `9` string, `10` string, "
                    "`11` string, `12` string, `13` string")
    fuel = spark.createDataFrame(
        FUEL, "make string, model string, year string, fuelType string, city08 string, highway08 string, "
              "comb08 string, co2 string, fuelCost08 string")
    stations = spark.createDataFrame(
        STATIONS, "station_name string, fuel_type_code string, city string, state string, status_code string, "
                  "latitude string, longitude string")
    c = prepare(clean(complaints, CLEAN_RULES["complaints"]), PREPARE_COMPLAINTS)
    f = prepare(clean(fuel, CLEAN_RULES["fuel_economy"]), PREPARE_FUEL_ECONOMY)
    s = prepare(clean(stations, CLEAN_RULES["stations"]), PREPARE_STATIONS)
    dims = star.build_dimensions(c, f, s)
    return dims, star.build_facts(c, f, s, dims)


def test_dimensions(model):
    dims, _ = model
    assert rows(dims["dim_vehicle"], ["vehicle_key"]) == [
        (1, "ACME", "ROADSTER", 2020.0), (2, "MIRA", "ONE", 2022.0), (3, "ZENITH", "VAN", 2021.0)]
    assert rows(dims["dim_location"], ["location_key"]) == [(1, "NV", "RENO"), (2, "TX", "AUSTIN"), (3, "TX", None)]
    assert rows(dims["dim_fuel_type"], ["fuel_type_key"]) == [
        (1, "CNG"), (2, "ELEC"), (3, "ELECTRICITY"), (4, "REGULAR")]


def test_fact_complaints(model):
    _, facts = model
    assert rows(facts["fact_complaints"], ["complaint_fact_key"]) == [
        (1, 1, 2, "BRAKES", 2, 1.0, 1.0), (2, 1, 3, "ENGINE", 1, 2.0, 0.0),
        (3, 3, None, None, 0, 0.0, 0.0), (4, None, 1, "ENGINE", 1, 0.0, 0.0)]


def test_fact_fuel_economy(model):
    _, facts = model
    assert rows(facts["fact_fuel_economy"], ["fuel_economy_fact_key"]) == [
        (1, 1, 4, 21.5, 31.0, 24.0, 149.5, 1900.0), (2, 2, 3, 120.0, 100.0, 110.0, 0.0, 600.0)]


def test_fact_fuel_stations(model):
    _, facts = model
    assert rows(facts["fact_fuel_stations"], ["fuel_station_fact_key"]) == [
        (1, 2, 2, "E", 2, 31.0, -98.0), (2, 3, 1, "E", 1, None, None)]


def test_prepare_names_a_missing_required_column(spark):
    df = spark.createDataFrame([("1", "a")], "`1` string, `3` string")
    with pytest.raises(ValueError, match="injuries"):
        prepare(df, PREPARE_COMPLAINTS)
