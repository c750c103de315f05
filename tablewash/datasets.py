"""Definitions and quality specs for the three datasets that the built-in jobs clean."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.outliers import Range
from tablewash.quality import Completeness, Integrity, QualitySpec, Standardization
from tablewash.sources.catalog import load_declared_tables

PASS_SCORE = 0.5

PEOPLE_SPEC = Completeness(
    table="people",
    # Columns checked for missing values, and their default fill values.
    defaults={
        "age": 0,
        "salary": 0.0,
        "department": "Unknown",
        "city": "Unknown",
        "score": 0.0,
    },
    key="id",
)

CONTACTS_SPEC = Standardization(
    table="contacts",
    key="id",
    compared=("name", "email", "join_date", "phone", "score"),
    email="email",
    date="join_date",
    phone="phone",
)

CONTACT_COLUMNS = [CONTACTS_SPEC.key, *CONTACTS_SPEC.compared]

SHOP_SPEC = Integrity(
    parent="shop_customers",
    parent_key="id",
    child="shop_orders",
    foreign_key="customer_id",
    types={("shop_customers", "age"): "int", ("shop_orders", "price"): "float"},
    # Values outside these ranges are outliers.
    ranges={"age": Range(0, 120), "balance": Range(high=9000)},
    amount="balance",
    currency="currency",
    # The shop's accounting treats unknown currencies as USD and parses prices by stripping symbols.
    default_rate=1.0,
    money_text=[("shop_orders", "price")],
    money_mode="strip",
    fixes="customer_fixes",
    child_key="order_id",
)


@dataclass(frozen=True)
class Dataset:
    """A quality spec, the input tables its repairs need, and the step limit for recipe search."""

    spec: QualitySpec
    inputs: tuple[str, ...]
    step_limit: int

    def load(self, spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
        return load_declared_tables(spark, input_dir, self.inputs)


DATASETS = {
    "nulls": Dataset(PEOPLE_SPEC, PEOPLE_SPEC.tables, step_limit=20),
    "duplicates": Dataset(CONTACTS_SPEC, CONTACTS_SPEC.tables, step_limit=20),
    "integrity": Dataset(
        SHOP_SPEC, (*SHOP_SPEC.tables, SHOP_SPEC.fixes), step_limit=25
    ),
}
