"""What a car should cost, by what others ask for similar ones.

The logarithm of a price is taken as a sum of effects: of the model year, the
make, the mileage and so on, each estimated as a median of what the effects
before it leave over.  Medians, and a bound on what is left over, keep prices
stored in another currency from spoiling the rest.

Listings are dealt into two halves that learn apart, and each half's cars are
valued by the other half's effects.  So no car's own price has any part in its
valuation, at the cost of one pass per effect over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.text import strip_ws
from carlot.session import work_root
from carlot.sources.tables import growing, read_tables

VALUED_BY = ["pricing", "vehicle", "specs", "appearance", "status", "listing_feature"]
LEFT_OVER = 1.5  # bound on what one price can add to an effect, as a logarithm
FEW = 4  # an effect seen in so many prices counts half
COMMON = 1000  # a value that more than one in so many cars have is common


def _effects() -> list[Column]:
    """Attributes whose effects are learned, in this order; each is a text."""
    name = lambda c: F.lower(strip_ws(F.col(c)))
    together = lambda *cs: F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("?")) for c in cs])
    return [together(F.col("year")), together(name("make")), together(F.floor(F.sqrt(F.col("mileage") / 1000))),
            together(name("make"), name("model")), together(F.col("year")), together(F.col("engine_size"), F.col("engine_type")),
            together(F.col("body_type")), together(F.col("transmission"), F.col("drive_type"), F.col("steering_wheel")),
            together(F.col("condition"), F.col("cleared_customs")), together(F.col("interior_material"), F.col("sunroof")),
            together(F.least(F.col("features"), F.lit(40)))]


def with_effects(cars: DataFrame, found: DataFrame, name: str, total: int) -> DataFrame:
    """``cars`` with the row of ``found`` for their value of ``name``.

    A common value would bring all its cars to one task.  There are at most
    ``COMMON`` such values, so their rows are broadcast and those cars stay
    where they are; only cars with rarer values are shuffled.
    """
    is_common = F.col("cars") * COMMON > total
    common, rare = F.broadcast(found.where(is_common).drop("cars")), growing(found.where(~is_common).drop("cars"))
    return cars.join(common, name).unionByName(cars.join(common.select(name), name, "left_anti").join(rare, name))


def predict_prices(tables: dict[str, DataFrame]) -> DataFrame:
    """``listing_id, price, predicted_price`` per pricing row.

    Every price above 0 teaches; all rows are valued, missing attributes being
    a value like others.  The prediction is NULL only if no other listing has
    a price above 0.
    """
    features = tables["listing_feature"].groupBy("listing_id").agg(F.count(F.lit(1)).alias("features"))
    cars = tables["pricing"].select("listing_id", "price", "year", "mileage")
    for t in ("vehicle", "specs", "appearance", "status"):
        cars = cars.join(growing(tables[t]), "listing_id", "left")
    log_price = F.when(F.col("price") > 0, F.ln(F.col("price").cast("double")))
    effects = {f"e{i}": e for i, e in enumerate(_effects())}
    cars = cars.join(growing(features), "listing_id", "left").select(
        "listing_id", "price", log_price.alias("log_price"), F.pmod(F.xxhash64("listing_id"), F.lit(2)).alias("half"), *[e.alias(n) for n, e in effects.items()])
    work_root(cars.sparkSession)
    cars = cars.checkpoint()
    total = cars.count()

    halves = {r.half: r for r in cars.where("log_price IS NOT NULL").groupBy("half").agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_price").alias("total"), F.percentile_approx("log_price", 0.5).alias("middle")).collect()}
    if len(halves) < 2:
        # All prices lie in one half: each car is valued by the mean of the others.
        n, total = next(((r.n, r.total) for r in halves.values()), (0, 0.0))
        others = F.lit(n) - F.col("log_price").isNotNull().cast("int")
        return cars.select("listing_id", "price", F.when(others > 0, F.exp((F.lit(total) - F.coalesce("log_price", F.lit(0.0))) / others)).alias("predicted_price"))

    # ``learned`` is the sum of the own half's effects, ``predicted`` that of the other half's.
    own = lambda a, b: F.when(F.col("half") == 0, a).otherwise(b)
    middles = [F.lit(halves[h].middle) for h in (0, 1)]
    cars = cars.withColumns({"learned": own(*middles), "predicted": own(*middles[::-1])})
    for name in effects:
        left = F.greatest(F.least(F.col("log_price") - F.col("learned"), F.lit(LEFT_OVER)), F.lit(-LEFT_OVER))
        of_half = lambda h: F.when((F.col("half") == h) & F.col("log_price").isNotNull(), left)
        effect = lambda h: F.coalesce(F.percentile_approx(of_half(h), 0.5) * F.count(of_half(h)) / (F.count(of_half(h)) + FEW), F.lit(0.0))
        found = cars.groupBy(name).agg(effect(0).alias("of_0"), effect(1).alias("of_1"), F.count(F.lit(1)).alias("cars")).checkpoint()
        cars = with_effects(cars, found, name, total).withColumns({
            "learned": F.col("learned") + own(F.col("of_0"), F.col("of_1")), "predicted": F.col("predicted") + own(F.col("of_1"), F.col("of_0"))})
        cars = cars.drop(name, "of_0", "of_1").checkpoint()
    return cars.select("listing_id", "price", F.exp("predicted").alias("predicted_price"))


def run_predict_prices(spark: SparkSession, root: str) -> DataFrame:
    """A fair price for every stored listing."""
    return predict_prices(read_tables(spark, root, VALUED_BY))
