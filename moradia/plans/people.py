"""Jobs about the people that projects house, told apart by their tax ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moradia.functions.bands import income_band
from moradia.functions.masks import cpf_digits
from moradia.operators.joins import lookup_join, with_municipality
from moradia.session import new_run_dir
from moradia.sources.tables import read_raw

SUBSTITUTED, SWAPPED, MISSING = "trocado", "invertido", "faltante"
# Marks an entry of an id from which no digit went.
WHOLE = 110


def near_tax_ids(*registers: DataFrame) -> DataFrame:
    """Pairs of tax ids that one typing slip turns into each other, with the rows of each.

    ``registers`` are tables with a column ``cpf`` in any spelling, taken
    together. A slip is one wrong digit (``trocado``), two neighbouring digits
    swapped (``invertido``) or one digit missing (``faltante``).

    Ids are counted first. Then each eleven-digit one is listed under all ten
    digits that are left when one goes, and each ten-digit one under itself.
    Ids one slip apart share such an entry. At most 102 different ids can share
    one, so no entry is ever hot, however many rows an id has.
    """
    typed = registers[0].select("cpf")
    for register in registers[1:]:
        typed = typed.unionByName(register.select("cpf"))
    digits = typed.select(cpf_digits(F.col("cpf"), (10, 11)).alias("digits")).where("digits IS NOT NULL")
    # An id travels as one number: its digits, then 1 if there are eleven. That is half the size of its text.
    eleven = F.length("digits") == 11
    counted = digits.select((F.col("digits").cast("bigint") * 2 + eleven.cast("bigint")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))

    # What is left without the digit at each place has ten digits, too. An entry keeps only that and the digit that went, with its place.
    number = F.shiftright("id", 1)
    digit = [F.call_function("div", number, F.lit(10**k)) % 10 for k in range(11)]
    shorter = [
        # Of equal digits in a row, each leaves the same.
        F.when(F.lit(True) if k == 0 else digit[k] != digit[k - 1], _entry(F.call_function("div", number, F.lit(10 ** (k + 1))) * 10**k + number % 10**k, digit[k] + 10 * k))
        for k in range(11)
    ]
    listed = F.when(F.col("id") % 2 == 1, F.array_compact(F.array(*shorter))).otherwise(F.array(_entry(number, F.lit(WHOLE))))
    entries = counted.select("n", F.inline(listed))
    twice = entries.groupBy("rest").agg(F.count("*").alias("entries")).where("entries > 1").select("rest")
    shared = entries.join(twice, "rest", "left_semi").groupBy("rest").agg(F.collect_list(F.struct("gone", "n")).alias("ids"))
    rest = F.lpad(F.col("rest").cast("string"), 10, "0")

    def restored(entry: Column) -> Column:
        place = F.lit(10) - F.floor(entry["gone"] / 10).cast("int")
        whole = F.concat(F.substring(rest, F.lit(1), place), (entry["gone"] % 10).cast("string"), F.substring(rest, place + 1, F.lit(10)))
        return F.struct(F.when(entry["gone"] == WHOLE, rest).otherwise(whole).alias("id"), entry["n"].alias("n"))

    shared = shared.select("rest", F.transform("ids", restored).alias("ids"))
    pairs = shared.select("rest", "ids", F.explode("ids").alias("a")).select("rest", "a", F.explode("ids").alias("b")).where("a.id < b.id")

    a, b = F.col("a.id"), F.col("b.id")
    both = (F.length(a) == 11) & (F.length(b) == 11)
    differ = F.filter(F.sequence(F.lit(1), F.lit(11)), lambda k: F.substring(a, k, F.lit(1)) != F.substring(b, k, F.lit(1)))
    first = F.get("differ", F.lit(0))
    swapped = F.concat(F.left(a, first - 1), F.substring(a, first + 1, F.lit(1)), F.substring(a, first, F.lit(1)), F.substring(a, first + 2, F.lit(11))) == b
    slip = F.when(~both, MISSING).when(F.size("differ") == 1, SUBSTITUTED).when(swapped, SWAPPED)
    # Swapped digits share two entries; the one without the first of them counts.
    once = ~both | (F.col("rest") == _without(a, first).cast("bigint"))
    return (
        pairs.where(F.length(a) + F.length(b) > 20)
        .withColumn("differ", differ)
        .withColumn("erro", slip)
        .where(once & F.col("erro").isNotNull())
        .select(a.alias("cpf_a"), b.alias("cpf_b"), "erro", F.col("a.n").alias("registros_a"), F.col("b.n").alias("registros_b"))
    )


def _entry(rest: Column, gone: Column) -> Column:
    return F.struct(rest.alias("rest"), gone.cast("int").alias("gone"))


def _without(digits, place):
    """``digits`` without the one at ``place``, counted from 1."""
    return F.concat(F.left(digits, place - 1), F.substring(digits, place + 1, F.lit(11)))


# The three columns by which people are counted, and the size of the sketches: 2**16 cells, an error of about 0.4 %.
PEOPLE_COLUMNS = ("uf", "programa", "faixa_renda")
SKETCH_SIZE = 16


def people_sketches(beneficiarios: DataFrame, projetos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Per state, programme and income band: a sketch of the different people housed, ``pessoas``.

    People are told apart by tax id; rows without a usable one are left out. A
    person counts for every project row of their ``id_projeto``, or with null
    programme and state if there is none. Sketches of several deliveries can be
    merged, and a person who is in more than one still counts once.
    """
    placed = with_municipality(projetos.where("id_projeto IS NOT NULL"), municipios, columns=("uf",)).select("id_projeto", "programa", "uf").distinct()
    people = beneficiarios.select("id_projeto", cpf_digits(F.col("cpf")).alias("cpf"), income_band("renda_mensal").alias("faixa_renda")).where("cpf IS NOT NULL")
    housed = lookup_join(people, placed, "id_projeto")
    return housed.groupBy(*PEOPLE_COLUMNS).agg(F.hll_sketch_agg("cpf", SKETCH_SIZE).alias("pessoas"))


def store_people(sketches: DataFrame, folder: str, delivery: str) -> None:
    """Write the sketches of one delivery of registrations to ``folder``; writing it again replaces it."""
    sketches.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/entrega={delivery}")


def people_cube(sketches: DataFrame) -> DataFrame:
    """Different people by state, programme and income band, and by every subset of these columns.

    ``nivel`` adds 4, 2 and 1 for each column, in that order, that is summed over.
    Subtotals merge sketches, since people counted in two groups would count twice.
    """
    merged = sketches.groupBy(*PEOPLE_COLUMNS).agg(F.hll_union_agg("pessoas").alias("pessoas"))
    return merged.cube(*PEOPLE_COLUMNS).agg(
        F.grouping_id().cast("bigint").alias("nivel"), F.hll_sketch_estimate(F.hll_union_agg("pessoas")).alias("pessoas")
    )


def distinct_people_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the people of ``folder`` as a first delivery and returns their cube, from what is stored."""
    store = new_run_dir(spark, "distinct_people_cube")
    store_people(people_sketches(*(read_raw(spark, folder, t) for t in ("beneficiarios", "projetos", "municipios"))), store, "inicial")
    return people_cube(spark.read.parquet(store))


# Fewest people in a published group.
SMALLEST_GROUP = 10
# From the smallest area to the largest: its name, the columns that tell areas apart, and the one a person needs to be in one.
AREAS = (("municipio", ["uf", "id_municipio"], "id_municipio"), ("uf", ["uf"], "uf"), ("brasil", [], None))


def open_beneficiary_data(beneficiarios: DataFrame, projetos: DataFrame, municipios: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """How many people are housed by area, programme and income band, in groups of at least ``smallest``.

    People are told apart by tax id and placed by every project row of their
    ``id_projeto``; those without a usable tax id or a project are left out. Groups
    of a municipality with too few people are merged into their state, what is
    too small there into the whole country, and what is still too small is withheld.

    A small group is known by its people running out before ``smallest``. Spark
    applies that limit before it shuffles, so a group may hold any share of the rows.
    """
    known = municipios.withColumn("conhecido", F.lit(True))
    placed = with_municipality(projetos.where("id_projeto IS NOT NULL"), known, columns=("uf", "conhecido")).select(
        "id_projeto", "programa", "uf", F.when(F.col("conhecido"), F.col("id_municipio")).alias("id_municipio"), F.lit(True).alias("com_projeto")
    )
    people = beneficiarios.select("id_projeto", cpf_digits(F.col("cpf")).alias("cpf"), income_band("renda_mensal").alias("faixa_renda")).where("cpf IS NOT NULL")
    left = lookup_join(people, placed.distinct(), "id_projeto").where("com_projeto")

    published = []
    for area, columns, needed in AREAS:
        group = [*columns, "programa", "faixa_renda"]
        # People outside every area of this size are a group each, and so go on to the next.
        alone = F.when(F.col(needed).isNull(), F.col("cpf")) if needed else F.lit(None).cast("string")
        left = left.select(*group, "cpf").distinct().withColumn("_alone", alone)
        published.append(
            left.groupBy(*group, "_alone").agg(F.count("*").alias("pessoas")).where(F.col("pessoas") >= smallest).select(
                F.lit(area).alias("nivel"),
                *(F.col(c) if c in group else F.lit(None).cast(t).alias(c) for c, t in (("uf", "string"), ("id_municipio", "bigint"))),
                "programa", "faixa_renda", "pessoas",
            )
        )
        within = Window.partitionBy(*group, "_alone")
        first = left.withColumn("_place", F.row_number().over(within.orderBy("cpf"))).where(F.col("_place") <= smallest)
        left = first.withColumn("_people", F.count("*").over(within)).where(F.col("_people") < smallest)
    return published[0].unionByName(published[1]).unionByName(published[2])
