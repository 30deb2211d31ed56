"""Table schemas and CSV layouts for the three inputs."""

from dataclasses import dataclass

from tillcast.columns import SALES_KEY, STORE_WEEK_KEY


@dataclass(frozen=True)
class Field:
    """A column, with its Spark type (or "flag") and its CSV header names in order of preference."""

    name: str
    dtype: str
    headers: tuple[str, ...] = ()
    required: bool = False


@dataclass(frozen=True)
class Layout:
    """The schema of one input. `row_id` names the surrogate key column assigned at load time."""

    table: str
    file_name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    row_id: str | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def values(self) -> list[str]:
        return [name for name in self.names if name not in self.key]

    @property
    def tie_breaks(self) -> list[str]:
        """The tie-breaker columns for duplicate keys within a file, with string columns last."""
        string_cols = {field.name for field in self.fields if field.dtype == "string"}
        return sorted(self.values, key=lambda name: name in string_cols)

    @property
    def table_fields(self) -> tuple[Field, ...]:
        if self.row_id is None:
            return self.fields
        return (Field(self.row_id, "bigint"), *self.fields, RECEIVED_AT)


STORE = Field("store_id", "bigint", ("Store",), required=True)
DATE = Field("week_date", "date", ("Date",), required=True)
HOLIDAY = Field("is_holiday", "flag", ("IsHoliday",))
RECEIVED_AT = Field("received_at", "timestamp_ntz")

SALES = Layout(
    table="dept_sales",
    file_name="train.csv",
    key=SALES_KEY,
    fields=(
        STORE,
        Field("dept_id", "bigint", ("Dept",), required=True),
        DATE,
        Field(
            "weekly_sales", "double", ("Weekly_Sales", "weekly_sales"), required=True
        ),
        HOLIDAY,
    ),
    row_id="sale_id",
)

READINGS = Layout(
    table="store_covariates",
    file_name="features.csv",
    key=STORE_WEEK_KEY,
    fields=(
        STORE,
        DATE,
        Field("temperature", "double", ("Temperature",)),
        Field("fuel_price", "double", ("Fuel_Price",)),
        Field("cpi", "double", ("CPI",)),
        Field("unemployment", "double", ("Unemployment",)),
        Field("promo_spend", "double", ("Promo_Spend",)),
        HOLIDAY,
    ),
    row_id="reading_id",
)

STORES = Layout(
    table="stores",
    file_name="stores.csv",
    key=("store_id",),
    fields=(
        STORE,
        Field("store_name", "string", ("Name",)),
        Field("store_format", "string", ("Format",)),
        Field("floor_area", "bigint", ("Area",)),
    ),
)

LAYOUTS = (SALES, READINGS, STORES)
