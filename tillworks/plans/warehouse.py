"""Downstream access to the lake: fixed paths, SQL scripts, version history and a star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import line_cents, revenue_cents, to_cents, to_euros
from tillworks.jobs import history, mart, refresh, scripts
from tillworks.operators.joins import union_by_name
from tillworks.operators.ordering import running_totals
from tillworks.plans import audits, dashboard, sales, sql
from tillworks.plans.lake import create_lake_with_history
from tillworks.scratch import materialize, new_scratch_path
from tillworks.sources import bronze, inputs

_KEY_COLUMNS = ("tienda_id", "categoria", "hora_dia")
_VALUE_COLUMNS = ("valor_1", "valor_2", "valor_3")


def publish_layers_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Bronze and Gold by fixed path after a load, a correction and a no-op refresh."""
    root = create_lake_with_history(spark, data_dir)
    layer_specs = {
        "bronze": (f"{root}/bronze/ventas/*.parquet", line_cents()),
        "gold": (f"{root}/gold/store_report/*.parquet", to_cents("ingresos_totales")),
    }
    report_cache: refresh.ReportCache = {}

    def refresh_and_summarize(step: int) -> DataFrame:
        refresh.refresh_gold(spark, root, report_cache)
        layer_dfs = (
            spark.read.parquet(pattern).withColumns(
                {"capa": lit(layer), "cents": cents}
            )
            for layer, (pattern, cents) in layer_specs.items()
        )
        return materialize(
            union_by_name(*layer_dfs)
            .groupBy("capa", "tienda_id")
            .agg(
                count("*").alias("filas"),
                to_euros(sum_or_zero("cents")).alias("ingresos"),
            )
            .select(lit(step).alias("paso"), "*")
        )

    initial_df = refresh_and_summarize(1)
    bronze.replace_batches(inputs.incoming_sales(spark, data_dir), root)
    return union_by_name(initial_df, refresh_and_summarize(2), refresh_and_summarize(3))


LAYERS_BY_STEP_SQL = f"""
SELECT paso, unnest(['bronze', 'gold']) AS capa, tienda_id,
       unnest([count(*), count(DISTINCT [categoria])]) AS filas, {sql.REVENUE}::DOUBLE AS ingresos
FROM (
    SELECT *, 1 AS paso FROM bronze_ventas
    UNION ALL SELECT *, unnest([2, 3]) FROM {sql.CORRECTED_SALES}
) GROUP BY paso, tienda_id
"""


def run_sql_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine standard queries as one SQL script over the layers and union the results."""
    root = create_lake_with_history(spark, data_dir)
    refresh.refresh_gold(spark, root)

    def to_common_schema(query_name: str, df: DataFrame) -> DataFrame:
        keys = [col(column) for column in df.columns if column in _KEY_COLUMNS]
        values = [col(column) for column in df.columns if column not in _KEY_COLUMNS]
        padded_values = zip(values + [lit(None)] * len(_VALUE_COLUMNS), _VALUE_COLUMNS)
        return df.select(
            lit(query_name).alias("consulta"),
            monotonically_increasing_id().alias("place"),
            [*keys, lit(None)][0].cast("string").alias("clave"),
            *(value.cast("double").alias(column) for value, column in padded_values),
        )

    results = scripts.run_script(spark, root, scripts.standard_queries_script())
    combined_df = union_by_name(*(to_common_schema(*result) for result in results))
    return running_totals(combined_df, ["consulta"], ["place"], lit(1)).select(
        "consulta", (col("preceding") + 1).alias("fila"), "clave", *_VALUE_COLUMNS
    )


QUERY_RESULTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS consulta, row_number() OVER () AS fila, {key}::VARCHAR AS clave,
               {first}::DOUBLE AS valor_1, {second}::DOUBLE AS valor_2, {third}::DOUBLE AS valor_3
        FROM ({statement})"""
    for name, statement, key, first, second, third in [
        ("bronze_row_count", audits.ROW_COUNT_SQL, "NULL", "#1", "NULL", "NULL"),
        (
            "invalid_line_count",
            audits.INVALID_LINE_COUNT_SQL,
            "NULL",
            "#1",
            "NULL",
            "NULL",
        ),
        ("top_stores", sales.TOP_STORES_SQL, "#1", "#2", "#3", "NULL"),
        (
            "avg_line_by_category",
            sales.AVG_LINE_BY_CATEGORY_SQL,
            "#1",
            "#2",
            "NULL",
            "NULL",
        ),
        ("below_average", dashboard.BELOW_AVERAGE_SQL, "#1", "#2", "#3", "NULL"),
        ("sales_by_hour", sales.SALES_BY_HOUR_SQL, "#1", "#2", "NULL", "NULL"),
        (
            "top_stores_in_category",
            sales.TOP_STORES_IN_CATEGORY_SQL,
            "#1",
            "#2",
            "NULL",
            "NULL",
        ),
        ("category_summary", sales.CATEGORY_SUMMARY_SQL, "#1", "#2", "#3", "#4"),
        ("reconcile_by_store", audits.RECONCILE_BY_STORE_SQL, "#1", "#2", "#3", "#4"),
    ]
)


def gold_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the Gold metrics with its validity date range (SCD Type 2)."""
    sales_df = inputs.sales(spark, data_dir)
    uploads_df = inputs.uploads(spark, data_dir)
    return history.publish_gold_history(sales_df, uploads_df, new_scratch_path(spark))


GOLD_VERSIONS_SQL = f"""
WITH lines AS (
    SELECT *, coalesce(recibido_en, (SELECT max(recibido_en) FROM lotes))::DATE AS arrived
    FROM bronze_ventas LEFT JOIN lotes USING (lote_id)
), changes AS (
    SELECT tienda_id, categoria, valido_desde, {sql.REVENUE} AS revenue, {sql.TICKETS} AS tickets
    FROM lines JOIN (SELECT DISTINCT arrived AS valido_desde FROM lines) ON arrived <= valido_desde
    GROUP BY tienda_id, categoria, valido_desde
    QUALIFY [revenue, tickets] IS DISTINCT FROM
        lag([revenue, tickets]) OVER (PARTITION BY tienda_id, categoria ORDER BY valido_desde)
)
SELECT tienda_id, categoria, valido_desde,
       lead(valido_desde) OVER (PARTITION BY tienda_id, categoria ORDER BY valido_desde) - 1
           AS valido_hasta,
       revenue::DOUBLE AS ingresos_totales, tickets AS total_tickets
FROM changes
"""


def load_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical, then incoming sales into a star schema and total by dimension member."""
    root = new_scratch_path(spark)
    catalog_df = inputs.catalog(spark, data_dir)
    for load_id, read_sales in enumerate((inputs.sales, inputs.incoming_sales), 1):
        mart.load_mart(read_sales(spark, data_dir), catalog_df, root, load_id)

    def aggregate_by_member(dimension: str) -> DataFrame:
        totals_df = (
            mart.FACTS.read(spark, root)
            .groupBy(col(f"clave_{dimension}").alias("clave"))
            .agg(count("*").alias("lineas"), revenue_cents().alias("cents"))
        )
        dimension_df = mart.DIMENSIONS[dimension].read(spark, root)
        return dimension_df.join(totals_df, "clave", "left").select(
            lit(dimension).alias("dimension"),
            *("miembro", "clave", "carga"),
            zeroifnull("lineas").alias("lineas"),
            to_euros(zeroifnull("cents")).alias("ingresos"),
        )

    return union_by_name(*map(aggregate_by_member, mart.DIMENSIONS))


# Selects every column except the surrogate keys, which are hashes.
MEMBER_TOTALS_SQL = f"""
SELECT dimension, miembro, min(carga) AS carga, count(sold) AS lineas,
       coalesce(sum(amount), 0)::DOUBLE AS ingresos
FROM (
    SELECT unnest(['tienda', 'producto', 'fecha']) AS dimension,
           unnest([tienda_id, producto, {sql.parse_timestamp("timestamp")}::DATE::VARCHAR]) AS miembro,
           carga, true AS sold, {sql.AMOUNT} AS amount
    FROM (SELECT *, 1 AS carga FROM bronze_ventas UNION ALL SELECT *, 2 FROM ventas_entrantes)
    UNION ALL SELECT 'producto', producto, 1, NULL, NULL FROM catalogo
    UNION ALL SELECT unnest(['tienda', 'producto', 'fecha']), NULL, 1, NULL, NULL
) GROUP BY dimension, miembro
"""
