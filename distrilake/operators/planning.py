"""Stock movements between depots, age of the stock, vehicle trips and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from distrilake.functions import to_double
from distrilake.llm.common import stored
from distrilake.operators.star import distinct_events, distinct_movements, latest_day

# --- stock ------------------------------------------------------------------


def depot_transfers(movements: DataFrame) -> DataFrame:
    """Units that each depot sent to and received from others, per day and code.

    Within a day, code and lot, exits in one depot are matched with entries in
    others.  The side with more units gives up what is matched in the order of
    its depots: each takes what the depots before it leave of the total.  The
    window that adds these up holds one row per depot.
    """
    counted = distinct_movements(movements).filter(
        ((F.col("tipo") == "SALIDA") & (F.col("cantidad") < 0)) | ((F.col("tipo") == "ENTRADA") & (F.col("cantidad") > 0))
    )
    net = counted.groupBy("fecha", "cod_inventario", "lote", "bodega").agg(F.sum("cantidad").alias("net"))
    lot = Window.partitionBy("fecha", "cod_inventario", "lote")
    before = lot.orderBy("bodega").rowsBetween(Window.unboundedPreceding, -1)
    sides = net.withColumns({"sent": F.greatest(-F.col("net"), F.lit(0)), "received": F.greatest("net", F.lit(0))})
    sides = sides.withColumn("moved", F.least(F.sum("sent").over(lot), F.sum("received").over(lot)))

    def matched(side: str) -> Column:
        left = F.col("moved") - F.coalesce(F.sum(side).over(before), F.lit(0))
        return F.greatest(F.least(F.col(side), left), F.lit(0))

    sides = sides.withColumns({"out": matched("sent"), "in": matched("received")})
    return sides.groupBy("fecha", "cod_inventario", "bodega").agg(
        F.sum("out").alias("transfer_out"),
        F.sum("in").alias("transfer_in"),
        F.sum(F.col("in") - F.col("out")).alias("transfer_net"),
        F.sum(F.col("sent") - F.col("out")).alias("sales_exits"),
        F.sum(F.col("received") - F.col("in")).alias("other_entries"),
    )


def stock_age_by_lot(movements: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The lots and entry days that the stock of each code and depot still holds.

    Units leave in the order in which they came in, so all units that ever
    left are those that came in first: an entry keeps what lies beyond them.
    Entries are added up by day and then within the day, so no window holds a
    position's whole history.
    """
    cutoff = latest_day(movements) if as_of is None else F.lit(as_of).cast("date")
    moves = distinct_movements(movements).filter(F.col("fecha") <= cutoff)
    position = ["cod_inventario", "bodega"]
    daily = moves.groupBy(*position, "fecha").agg(
        F.coalesce(F.sum(F.when(F.col("cantidad") > 0, F.col("cantidad"))), F.lit(0)).alias("came"),
        F.coalesce(F.sum(F.when(F.col("cantidad") < 0, -F.col("cantidad"))), F.lit(0)).alias("went"),
    )
    days = Window.partitionBy(*position)
    earlier = days.orderBy("fecha").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        F.struct(*position, "fecha").alias("day"), F.coalesce(F.sum("came").over(earlier), F.lit(0)).alias("before"), F.sum("went").over(days).alias("gone"), "came",
    ).filter(F.col("before") + F.col("came") > F.col("gone"))
    entries = moves.filter(F.col("cantidad") > 0)
    entries = entries.join(daily, F.struct(*[entries[c] for c in (*position, "fecha")]).eqNullSafe(F.col("day")))
    until = Window.partitionBy(*position, "fecha").orderBy("movimiento_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = F.col("before") + F.sum("cantidad").over(until) - F.col("gone")
    left = entries.withColumn("left", F.least(F.col("cantidad").cast("long"), reach)).filter(F.col("left") > 0)
    return left.groupBy(*position, "lote", "fecha").agg(
        F.sum("left").alias("units"), F.date_diff(F.max(cutoff), F.max("fecha")).alias("age_days"), F.min("vencimiento").alias("earliest_expiry")
    )


# --- fleet ------------------------------------------------------------------

EARTH_KM = 6371.0


def great_circle_km(from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance in km between two points given in degrees."""
    a, b = F.radians(from_lat), F.radians(to_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(to_lon) - F.radians(from_lon)) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def vehicle_trips(gps: DataFrame, gap_hours: float = 8, max_kmh: float = 120) -> DataFrame:
    """Each vehicle's trips: a new one starts after more than ``gap_hours`` without a stop.

    A leg joins two located stops of a trip with none between them; one longer
    than ``max_kmh`` allows for its time is impossible.  The windows hold one
    vehicle's stops, whose number time itself limits.
    """
    lat, lon = to_double("latitud"), to_double("longitud")
    stops = distinct_events(gps).filter(F.col("fecha_entrega").isNotNull()).select(
        "placa", "evento_id", F.col("fecha_entrega").alias("at"),
        F.when(lat.between(-90, 90) & lon.between(-180, 180), F.struct(F.col("fecha_entrega").alias("at"), lat.alias("lat"), lon.alias("lon"))).alias("place"),
    )
    order = Window.partitionBy("placa").orderBy("at", "evento_id")
    seconds = lambda start, end: F.timestamp_diff("MICROSECOND", start, end) / 1e6
    gap = seconds(F.lag("at").over(order), F.col("at"))
    stops = stops.withColumn("starts", F.when(gap.isNull() | (gap > gap_hours * 3600), F.col("at")))
    stops = stops.withColumn("trip_start", F.last("starts", ignorenulls=True).over(order))
    stops = stops.withColumn("last", F.last("place", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    leg = F.when(F.col("place").isNotNull() & (F.col("last.at") >= F.col("trip_start")), great_circle_km(F.col("last.lat"), F.col("last.lon"), F.col("place.lat"), F.col("place.lon")))
    stops = stops.withColumn("km", leg)
    impossible = F.col("km") > seconds(F.col("last.at"), F.col("at")) / 3600 * max_kmh
    return stops.groupBy("placa", "trip_start").agg(
        F.max("at").alias("trip_end"), F.count("*").alias("stops"), F.count("km").alias("legs"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"), F.count_if(impossible).alias("impossible_legs"),
    )


# --- demand -----------------------------------------------------------------

#: Weeks that are forecast at once, and as many that are held out to judge the forecast.
AHEAD = 4
#: How far a week moves the expected demand; the share that was best so far is used.
SHARES = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.45)
#: Past forecasts by which the shares are judged.
TRIALS = 6


def smoothed(series: Column, share: Column) -> Column:
    """Expected weekly demand after ``series``: each week moves it by ``share``, from the mean of the first eight on."""
    first = F.slice(series, 1, 8)
    start = F.reduce(first, F.lit(0.0), lambda a, v: a + v) / F.greatest(F.size(first), F.lit(1))
    return F.greatest(F.reduce(series, start, lambda level, v: level + share * (v - level)), F.lit(0.0))


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Units per product for the last ``AHEAD`` complete weeks, held out, and the weeks after them.

    Demand is smoothed exponentially.  The smoothing share is the one whose
    forecasts, made at ``TRIALS`` points before the held-out weeks, missed all
    products' sales by least squares.  Sales are added up per product and week
    and stored first, so they are read once; what follows holds one short
    array per product.
    """
    weekly = stored(sales.filter(F.col("producto").isNotNull()).groupBy("producto", F.to_date(F.date_trunc("week", "fecha")).alias("week")).agg(
        F.sum("cantidad").cast("double").alias("units"), F.max("fecha").alias("last")
    ), "weekly")
    latest = weekly.agg(F.max("last")).first()[0]
    if latest is None:
        return weekly.select("producto", F.col("week").alias("week_start"), F.lit(None).cast("long").alias("units"), F.lit(0.0).alias("forecast"))
    after = latest + dt.timedelta(days=1)
    after -= dt.timedelta(days=after.weekday())
    held_out = after - dt.timedelta(weeks=AHEAD)

    sold = F.map_from_entries(F.collect_list(F.struct("week", F.coalesce("units", F.lit(0.0)))))
    products = weekly.groupBy("producto").agg(F.min("week").alias("first"), sold.alias("sold")).filter(F.col("first") < F.lit(held_out))
    weeks = F.sequence("first", F.lit(after - dt.timedelta(weeks=1)), F.expr("INTERVAL 7 DAYS"))
    products = products.select("producto", F.transform(weeks, lambda w: F.coalesce(F.col("sold")[w], F.lit(0.0))).alias("series"))
    known = F.size("series") - AHEAD

    def missed(share: float) -> Column:
        """Squared errors of one product's forecasts at all trial points."""

        def at(trial: Column) -> Column:
            seen = known - AHEAD - trial * 2
            guess = smoothed(F.slice("series", 1, F.greatest(seen, F.lit(0))), F.lit(share))
            errors = F.reduce(F.slice("series", F.greatest(seen, F.lit(0)) + 1, AHEAD), F.lit(0.0), lambda a, v: a + (v - guess) * (v - guess))
            return F.when(seen > 0, errors).otherwise(0.0)

        return F.reduce(F.transform(F.sequence(F.lit(0), F.lit(TRIALS - 1)), at), F.lit(0.0), lambda a, v: a + v)

    errors = products.agg(*[F.sum(missed(share)).alias(str(i)) for i, share in enumerate(SHARES)]).first()
    share = F.lit(min(zip(errors, SHARES), key=lambda e: (e[0] is None, e))[1])

    rows = F.transform(
        F.sequence(F.lit(0), F.lit(2 * AHEAD - 1)),
        lambda i: F.struct(
            F.date_add(F.lit(held_out), i * 7).alias("week_start"),
            F.get("series", F.when(i < AHEAD, known + i)).cast("long").alias("units"),
            F.when(i < AHEAD, F.col("tested")).otherwise(F.col("expected")).alias("forecast"),
        ),
    )
    products = products.withColumns({"tested": smoothed(F.slice("series", 1, known), share), "expected": smoothed(F.col("series"), share)})
    return products.select("producto", F.inline(rows))
