"""The vehicle-safety model as data: cleaning rules, prepare specs, dimensions and facts."""

from __future__ import annotations

from motorstar.specs import CleanRules, DimensionSpec, FactSpec, Measure, PrepareSpec

# Names of the 20 tab-separated fields of a complaint line, by position.
# Positions 16 and 18 are unnamed codes and keep their positional names.
COMPLAINT_POSITIONS = {
    "0": "record_id", "1": "complaint_id", "2": "manufacturer", "3": "make", "4": "model",
    "5": "model_year", "6": "crash_flag", "7": "failure_date", "8": "fire_flag", "9": "injuries",
    "10": "deaths", "11": "component", "12": "city", "13": "state", "14": "vin",
    "15": "date_received", "17": "mileage", "19": "complaint_description",
}
COMPLAINT_FIELD_COUNT = 20

# The 20 source fields of a landed complaint record, in file order.
COMPLAINT_FIELDS = (
    "record_id", "complaint_id", "manufacturer", "make", "model", "model_year", "crash_flag",
    "failure_date", "fire_flag", "injuries", "deaths", "component", "city", "state", "vin",
    "date_received", "field_16", "mileage", "field_18", "complaint_description",
)

# Cleaning rules selected by the catalog's ``rules`` column.
CLEAN_RULES = {
    "complaints": CleanRules(name="complaints"),
    "stations": CleanRules(
        name="stations",
        uppercase=("station_name", "fuel_type_code", "city", "state", "status_code", "access_code"),
        numeric=("latitude", "longitude")),
    "fuel_economy": CleanRules(
        name="fuel_economy",
        uppercase=("make", "model", "fueltype", "trany", "drive"),
        numeric=("year", "city08", "highway08", "comb08", "co2", "fuelcost08"),
        non_negative=("comb08",)),
}
GENERIC_RULES = CleanRules(name="generic")


def rules_for(name: str | None) -> CleanRules:
    """The rules a catalog entry names; a null or unknown name means generic cleaning."""
    return CLEAN_RULES.get(name, GENERIC_RULES) if name else GENERIC_RULES


PREPARE_COMPLAINTS = PrepareSpec(
    rename=dict(COMPLAINT_POSITIONS),
    keep=("complaint_id", "make", "model", "model_year", "component", "city", "state",
          "injuries", "deaths"),
    keys=("make", "model", "component", "city", "state"),
    numeric=("model_year",),
    fill_zero=("injuries", "deaths"),
    required=("complaint_id", "make", "model", "model_year", "component", "city", "state",
              "injuries", "deaths"),
)

PREPARE_FUEL_ECONOMY = PrepareSpec(
    rename={"year": "model_year", "fueltype": "fuel_type"},
    keep=("make", "model", "model_year", "fuel_type", "city08", "highway08", "comb08", "co2",
          "fuelcost08"),
    keys=("make", "model", "fuel_type"),
    numeric=("model_year", "city08", "highway08", "comb08", "co2", "fuelcost08"),
    required=("make", "model", "model_year", "fuel_type", "city08", "highway08", "comb08", "co2",
              "fuelcost08"),
)

PREPARE_STATIONS = PrepareSpec(
    rename={"fuel_type_code": "fuel_type"},
    keep=("station_name", "fuel_type", "city", "state", "status_code", "latitude", "longitude"),
    keys=("station_name", "fuel_type", "city", "state", "status_code"),
    numeric=("latitude", "longitude"),
    required=("station_name", "fuel_type", "city", "state", "status_code", "latitude", "longitude"),
)

DIM_VEHICLE = DimensionSpec("dim_vehicle", "vehicle_key", ("make", "model", "model_year"),
                            required=("make", "model", "model_year"))
DIM_LOCATION = DimensionSpec("dim_location", "location_key", ("state", "city"), required=("state",))
DIM_FUEL_TYPE = DimensionSpec("dim_fuel_type", "fuel_type_key", ("fuel_type",),
                              required=("fuel_type",))

FACT_COMPLAINTS = FactSpec(
    "fact_complaints", "complaint_fact_key", (DIM_VEHICLE, DIM_LOCATION), ("component",),
    (Measure("complaint_count", "complaint_id", "count"),
     Measure("total_injuries", "injuries", "sum"),
     Measure("total_deaths", "deaths", "sum")))

FACT_FUEL_ECONOMY = FactSpec(
    "fact_fuel_economy", "fuel_economy_fact_key", (DIM_VEHICLE, DIM_FUEL_TYPE), (),
    (Measure("avg_city_mpg", "city08", "mean"),
     Measure("avg_highway_mpg", "highway08", "mean"),
     Measure("avg_combined_mpg", "comb08", "mean"),
     Measure("avg_co2_emissions", "co2", "mean"),
     Measure("avg_fuel_cost", "fuelcost08", "mean")))

FACT_FUEL_STATIONS = FactSpec(
    "fact_fuel_stations", "fuel_station_fact_key", (DIM_LOCATION, DIM_FUEL_TYPE), ("status_code",),
    (Measure("station_count", "station_name", "count"),
     Measure("avg_latitude", "latitude", "mean"),
     Measure("avg_longitude", "longitude", "mean")))

DIMENSIONS = (DIM_VEHICLE, DIM_LOCATION, DIM_FUEL_TYPE)
FACTS = (FACT_COMPLAINTS, FACT_FUEL_ECONOMY, FACT_FUEL_STATIONS)

# Reader settings the catalog does not carry, by source_key: the field count of
# the headerless complaint lines and declared column types of the fuel economy
# file (every other column stays text).
SOURCE_SETTINGS = {
    "vehicle_complaints": {"expected_fields": COMPLAINT_FIELD_COUNT},
    "fuel_economy": {"declared_types": {"id": "bigint"}},
    "fuel_stations": {"record_schema": "stations"},
}
