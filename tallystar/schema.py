"""Table definitions for the star schema and its source data.

Parquet does not enforce constraints, so they are stored as column metadata (``required``, ``unique``,
``max_length``, ``refers_to``). The load jobs and quality checks read them from here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
SALARY = DecimalType(15, 2)
SALARY_DIFFERENCE = DecimalType(17, 2)
YEARS = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
TOTAL = DecimalType(38, 2)

MAX_NAME_LENGTH = 255

# Placeholder for a skipped question in survey exports. Loads and reports treat it as a regular value.
NA = "NA"


@dataclass(frozen=True)
class Table:
    """A named schema. If ``key`` is set, an upsert replaces the row with the same key."""

    name: str
    schema: StructType
    comment: str = ""
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def rule(self, name: str) -> dict[str, object]:
        """Return the rule's value for each column that declares it, keyed by column name."""
        return {
            field.name: field.metadata[name]
            for field in self.schema
            if name in field.metadata
        }


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each distinct answer (``label``) to a surrogate key (``key``)."""

    name: str
    key: str
    label: str
    comment: str

    @property
    def table(self) -> Table:
        key = _field(self.key, LONG, required=True, unique=True)
        label = _field(
            self.label, TEXT, required=True, unique=True, max_length=MAX_NAME_LENGTH
        )
        return Table(f"dim_{self.name}", StructType([key, label]), self.comment)


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _field(name: str, data_type: DataType, **metadata: object) -> StructField:
    return StructField(name, data_type, metadata=metadata)


COUNTRY = Dimension(
    "country", "country_id", "country", "Countries that respondents live in"
)
EMPLOYMENT = Dimension(
    "employment", "employment_id", "employment_type", "Forms of employment, as answered"
)
DEVELOPER_TYPE = Dimension(
    "developer_type", "dev_type_id", "developer_type", "Roles, as answered"
)
DIMENSIONS = (COUNTRY, EMPLOYMENT, DEVELOPER_TYPE)

USED = "language_worked_with"
WANTED = "language_want_to_work_with"
CHOICE_COLUMNS = ("age", "remote_work", "ed_level", "main_branch")
ANSWER_COLUMNS = (
    "converted_comp_yearly",
    "years_of_experience",
    USED,
    WANTED,
    *CHOICE_COLUMNS,
)

# A response is a denormalized fact row, with dimension labels instead of surrogate keys.
RESPONSE_VALUE_COLUMNS = (
    *(dimension.label for dimension in DIMENSIONS),
    *ANSWER_COLUMNS,
)
RESPONSE_COLUMNS = ("response_id", *RESPONSE_VALUE_COLUMNS)

FACTS = Table(
    "fact_responses",
    StructType(
        [
            _field("response_id", LONG, required=True, unique=True),
            _field("country_id", LONG, required=True, refers_to=COUNTRY.table.name),
            _field("employment_id", LONG, refers_to=EMPLOYMENT.table.name),
            _field("dev_type_id", LONG, refers_to=DEVELOPER_TYPE.table.name),
            _field(
                "converted_comp_yearly",
                SALARY,
                comment="Pay per year, in one currency for everybody",
            ),
            _field(
                "years_of_experience",
                YEARS,
                comment="How long the respondent has been writing code",
            ),
            _field(
                USED,
                TEXT,
                comment="Technologies the respondent has used, separated by ';'",
            ),
            _field(
                WANTED,
                TEXT,
                comment="Technologies the respondent wants to use, separated by ';'",
            ),
            _field("age", TEXT, max_length=100),
            _field("remote_work", TEXT, max_length=255),
            _field("ed_level", TEXT, max_length=255),
            _field("main_branch", TEXT, max_length=255),
        ]
    ),
    comment="The latest answers of every respondent",
    key=("response_id",),
)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACTS)

# Load tracking tables, stored alongside the star schema and dropped when it is recreated.
QUEUED_FACTS = Table(
    "queued_facts",
    StructType([*FACTS.schema, *schema_of(feed=TEXT, arrival=LONG)]),
    comment="Facts that a stream or a series of deliveries has committed, and that are not merged yet",
)
MERGED_ARRIVALS = Table(
    "merged_arrivals",
    schema_of(response_id=LONG, feed=TEXT, arrival=LONG),
    comment="The highest arrival of each id that has been merged from each feed",
)
CHANGED_SINCE_CLUSTERING = Table(
    "changed_since_clustering",
    schema_of(response_id=LONG),
    comment="The ids loaded since the facts were clustered. Without this table they never were",
)
FILE_LOG = Table(
    "file_log",
    schema_of(
        file_no=LONG,
        file_name=TEXT,
        status=TEXT,
        rows_read=LONG,
        rows_skipped=LONG,
        ids_loaded=LONG,
    ),
    comment="What became of a file, for every time one was loaded",
)
DELIVERY_LOG = Table(
    "delivery_log",
    schema_of(
        batch_no=INT,
        digest=LONG,
        status=TEXT,
        rows_read=LONG,
        rows_skipped=LONG,
        ids_inserted=LONG,
        ids_updated=LONG,
        countries=LONG,
        employments=LONG,
        developer_types=LONG,
        facts=LONG,
        salary_total=TOTAL,
    ),
    comment="Every finished delivery, with a digest of its rows and the size of the star after it",
)
LOAD_TRACKING_TABLES = (
    QUEUED_FACTS,
    MERGED_ARRIVALS,
    CHANGED_SINCE_CLUSTERING,
    FILE_LOG,
    DELIVERY_LOG,
)

EXPORT_ANSWER_COLUMNS = (
    "response_id",
    "country",
    "employment",
    "dev_type",
    "converted_comp_yearly",
    "years_code",
    "years_code_pro",
    "language_have_worked_with",
    "language_want_to_work_with",
    *CHOICE_COLUMNS,
)
CURRENT_EXPORT = Table(
    "survey_rows",
    schema_of(
        row_no=LONG,
        batch_no=INT,
        submitted_at=TIMESTAMP,
        **dict.fromkeys(EXPORT_ANSWER_COLUMNS, TEXT),
    ),
    comment="The current edition's raw rows, numbered in delivery order",
)
LEGACY_EXPORT = Table(
    "survey_legacy_rows",
    schema_of(
        row_no=LONG,
        batch_no=INT,
        response_id=TEXT,
        country=TEXT,
        employment=TEXT,
        dev_type_name=TEXT,
        converted_comp=TEXT,
        years_code_pro=TEXT,
        years_code_professional=TEXT,
        language_worked_with=TEXT,
        language_want_to_work_with=TEXT,
        age=TEXT,
        ed_level=TEXT,
        main_branch=TEXT,
    ),
    comment="An older edition's raw rows, under that edition's headers",
)
DELIVERED_FILES = Table(
    "survey_files",
    schema_of(file_no=LONG, file_name=TEXT, content=TEXT),
    comment="Whole CSV files, numbered in delivery order",
)
STAGED_FACTS = Table(
    "fact_staged",
    schema_of(
        **{field.name: field.dataType for field in FACTS.schema}
        | {
            "converted_comp_yearly": DecimalType(20, 2),
            "years_of_experience": DecimalType(14, 2),
        },
        batch_no=INT,
    ),
    comment="Candidate facts on which no constraint has been enforced",
)
STAGED_MEMBERS = Table(
    "dim_staged",
    schema_of(member_id=LONG, dimension_name=TEXT, member_name=TEXT),
    comment="Candidate dimension members on which no constraint has been enforced",
)
