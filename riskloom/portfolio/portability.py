"""Data portability: export each account holder's profile and contracts as JSON and CSV.

Documents are stored as numbered records sorted by client. No task has to hold a whole document,
regardless of its contract count, and Parquet statistics allow data skipping on client lookups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    initcap,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, DecimalType, StructType

from riskloom.functions.underwriting import to_yearly_amount
from riskloom.operators.ordering import with_row_number
from riskloom.portfolio.clients import filter_active, with_region_or_id
from riskloom.portfolio.contracts import join_policyholders
from riskloom.sources.files import FileSystemClient
from riskloom.sources.workspace import materialize

PROFILE_FIELDS = (
    "age",
    "sexe",
    "imc",
    "enfants",
    "fumeur",
    "region",
    "email",
    "telephone",
)
CONTRACT_FIELDS = (
    "type_couverture",
    "statut",
    "prime_mensuelle",
    "prime_annuelle",
    "date_debut",
)

# CSV section titles and the line terminator for each format.
PROFILE_TITLE = "Mes informations"
CONTRACTS_TITLE = "Mon contrat"
LINE_TERMINATORS = {"json": "\n", "csv": "\r\n"}


def get_personal_data(
    clients: DataFrame, contracts: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return one row per active account holder and contract.

    Account holders without a contract get a single row with ``rang`` 0.
    """
    account_holders = (
        with_region_or_id(filter_active(clients).filter("a_un_compte"), regions)
        .withColumnRenamed("nom_region", "region")
        .select("client_id", *PROFILE_FIELDS)
    )
    terms = contracts.withColumn(
        "prime_annuelle", to_yearly_amount(col("prime_mensuelle"))
    )
    with_contracts = join_policyholders(
        terms.select("client_id", "contrat_id", *CONTRACT_FIELDS), account_holders
    )
    without_contracts = account_holders.join(
        contracts.select("client_id").distinct(), "client_id", "left_anti"
    )
    personal_data = materialize(
        with_contracts.unionByName(without_contracts, allowMissingColumns=True)
    )
    return with_row_number(
        personal_data, "rang", ["contrat_id"], within="client_id"
    ).selectExpr(
        "client_id",
        "IF(contrat_id IS NULL, 0, int(rang)) AS rang",
        *PROFILE_FIELDS,
        *CONTRACT_FIELDS,
    )


def build_csv_records(personal_data: DataFrame) -> DataFrame:
    """Build each client's CSV records (``ligne``, ``texte``): the profile, then the contracts."""

    def to_csv_line(fields: tuple[str, ...]) -> Column:
        return concat_ws(
            ",", *(_format_csv_field(name, personal_data.schema) for name in fields)
        )

    profile_lines = [
        lit(PROFILE_TITLE),
        lit(",".join(PROFILE_FIELDS)),
        to_csv_line(PROFILE_FIELDS),
    ]
    contracts_header = [lit(""), lit(CONTRACTS_TITLE), lit(",".join(CONTRACT_FIELDS))]
    return _build_records(
        personal_data, profile_lines + contracts_header, to_csv_line(CONTRACT_FIELDS)
    )


def build_json_records(personal_data: DataFrame) -> DataFrame:
    """Build JSON fragments that form one document per client when ordered by ``ligne``."""

    def to_json_object(fields: tuple[str, ...]) -> Column:
        return to_json(struct(*fields), {"ignoreNullFields": "false"})

    header_template = '{"client_id":%d,"mes_informations":%s,"mon_contrat":['
    header = format_string(header_template, "client_id", to_json_object(PROFILE_FIELDS))
    contract_line = concat(
        expr("IF(rang > 1, ',', '')"), to_json_object(CONTRACT_FIELDS)
    )
    return _build_records(personal_data, [header], contract_line, ending="]}")


def write_documents(records: DataFrame, export_dir: str, file_format: str) -> DataFrame:
    """Write ``json`` or ``csv`` document records to Parquet with line terminators appended.

    Returns the stored records with the terminators stripped.
    """
    terminator = LINE_TERMINATORS[file_format]
    path = f"{export_dir}/{file_format}"
    terminated = records.withColumn("texte", concat("texte", lit(terminator)))
    terminated.sortWithinPartitions("client_id", "ligne").write.parquet(path)
    stored = records.sparkSession.read.schema(terminated.schema).parquet(path)
    return stored.withColumn("texte", left("texte", length("texte") - len(terminator)))


def export_document(
    spark: SparkSession,
    export_dir: str,
    client_id: int,
    file_format: str,
    output_dir: str,
) -> str:
    """Write a client's ``json`` or ``csv`` document to a new directory and return the file path."""
    records = spark.read.parquet(f"{export_dir}/{file_format}").filter(
        col("client_id") == client_id
    )
    if records.isEmpty():
        raise LookupError(f"{export_dir} holds no document of client {client_id}.")
    terminator = LINE_TERMINATORS[file_format]
    lines = records.repartition(1).sortWithinPartitions("ligne")
    lines.select(left("texte", length("texte") - len(terminator))).write.text(
        output_dir, lineSep=terminator
    )
    fs = FileSystemClient(spark)
    path = f"{output_dir}/client_{client_id}.{file_format}"
    fs.move(*fs.paths(f"{output_dir}/part-*"), path)
    return path


def _build_records(
    personal_data: DataFrame,
    header_lines: list[Column],
    contract_line: Column,
    ending: str | None = None,
) -> DataFrame:
    """Explode rows into numbered records; a client's first row also emits the header and footer."""
    rank = col("rang")
    numbered_lines = [
        *(
            (lit(line_number), when(rank <= 1, text))
            for line_number, text in enumerate(header_lines, 1)
        ),
        (rank + len(header_lines), when(rank > 0, contract_line)),
        (lit(2**63 - 1), when(rank <= 1, lit(ending).cast("string"))),
    ]
    structs = (
        struct(n.cast("bigint").alias("ligne"), text.alias("texte"))
        for n, text in numbered_lines
    )
    return personal_data.select("client_id", inline(array(*structs))).dropna()


def _format_csv_field(name: str, schema: StructType) -> Column:
    """Format a column as a CSV field, quoting only when needed.

    Decimals drop trailing zeros but keep at least one decimal place.
    """
    text = col(name).cast("string")
    data_type = schema[name].dataType
    if isinstance(data_type, DecimalType):
        text = regexp_replace(text, r"(\.\d+?)0+$", "$1")
    elif isinstance(data_type, BooleanType):
        text = initcap(text)
    else:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        text = when(text.rlike('[,"\r\n]'), quoted).otherwise(text)
    return coalesce(text, lit(""))
