"""The data model: the statement file layout and the star schema it is loaded into."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(8,4)"
TOTAL_TYPE = "decimal(22,2)"

# The raw fields of a statement line and their CSV headers, in the standard column order.
RAW_HEADERS = {
    "date_raw": "Data de Compra",
    "holder_raw": "Nome no Cartão",
    "card_raw": "Final do Cartão",
    "category_raw": "Categoria",
    "merchant_raw": "Descrição",
    "installment_raw": "Parcela",
    "usd_raw": "Valor (em US$)",
    "rate_raw": "Cotação (em R$)",
    "brl_raw": "Valor (em R$)",
}
RAW_FIELDS = tuple(RAW_HEADERS)

# Default values stored in the warehouse for missing statement fields.
NOT_GIVEN = "Não informado"
UNCATEGORIZED = "Não categorizado"
NO_CARD = "0000"
SINGLE_PAYMENT = "Única"

# Merchant name that statements use for the payment of the previous bill.
BILL_PAYMENT = "Pagamento Recebido"

# Maximum length of each stored string column, in code points.
MAX_LENGTH = {
    "day_name": 20,
    "month_name": 20,
    "holder": 100,
    "card_last4": 4,
    "category": 200,
    "merchant": 200,
    "installment_label": 20,
    "source_file": 50,
}
NULLABLE_FIELDS = ("installment_no", "installment_count")

LINE_KEY = ("source_file", "line_no")
NATURAL_KEYS = ("purchase_date", "holder", "card_last4", "category", "merchant")
AMOUNT_FIELDS = ("amount_brl", "amount_usd", "fx_rate")
INSTALLMENT_FIELDS = ("installment_label", "installment_no", "installment_count")
CLEAN_FIELDS = (*NATURAL_KEYS, *AMOUNT_FIELDS, *INSTALLMENT_FIELDS)

# Cleaned lines that match on all of these columns represent the same charge.
CHARGE_KEY = (*NATURAL_KEYS, "installment_label", *AMOUNT_FIELDS)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition in the star schema. The first column is the surrogate key."""

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()

    @property
    def id(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "purchase_date": "date",
        "day": "int",
        "month": "int",
        "quarter": "int",
        "year": "int",
        "weekday": "int",
        "day_name": "string",
        "month_name": "string",
    },
    natural_key=("purchase_date",),
)
DIM_CARD = Table(
    "dim_card",
    {"card_id": "bigint", "holder": "string", "card_last4": "string"},
    natural_key=("holder", "card_last4"),
)
DIM_CATEGORY = Table(
    "dim_category",
    {"category_id": "bigint", "category": "string"},
    natural_key=("category",),
)
DIM_MERCHANT = Table(
    "dim_merchant",
    {"merchant_id": "bigint", "merchant": "string"},
    natural_key=("merchant",),
)
FACT = Table(
    "fact_transaction",
    {
        "txn_id": "bigint",
        "date_id": "bigint",
        "card_id": "bigint",
        "category_id": "bigint",
        "merchant_id": "bigint",
        "amount_brl": AMOUNT_TYPE,
        "amount_usd": AMOUNT_TYPE,
        "fx_rate": RATE_TYPE,
        "installment_label": "string",
        "installment_no": "int",
        "installment_count": "int",
        "source_file": "string",
    },
)
DIMENSIONS = (DIM_DATE, DIM_CARD, DIM_CATEGORY, DIM_MERCHANT)
DIMENSION_IDS = tuple(dimension.id for dimension in DIMENSIONS)
TABLES = (*DIMENSIONS, FACT)


@dataclass(frozen=True)
class Star:
    """A warehouse's star schema: four dimension tables and one fact table.

    ``stored_as`` maps tables to their physical names where these differ from the model's,
    so that audits can report the name used in the warehouse.
    """

    dates: DataFrame
    cards: DataFrame
    categories: DataFrame
    merchants: DataFrame
    facts: DataFrame
    stored_as: Mapping[Table, str] = field(default_factory=dict)

    @classmethod
    def of(cls, read_table: Callable[[Table], DataFrame], **options) -> "Star":
        return cls(*(read_table(table) for table in TABLES), **options)

    def __getitem__(self, table: Table) -> DataFrame:
        frames = (self.dates, self.cards, self.categories, self.merchants, self.facts)
        return frames[TABLES.index(table)]

    def name_of(self, table: Table) -> str:
        return self.stored_as.get(table, table.name)
