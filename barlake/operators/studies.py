"""Studies over the whole price history: strategy settings, what follows events, and volatility forecasts."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.indicators import series_window, with_trailing_means
from barlake.operators.signals import crossover_backtest, crossover_signals, is_above

FAST, SLOW = (5, 10, 20, 50), (20, 50, 100, 200)
HORIZONS = (1, 5, 10, 20)
#: Bars ahead that a forecast speaks of, and its inputs.
AHEAD = 30
INPUTS = ["volatility_30d", "volatility_7d", "usual_vol", "market_vol"]


def crossover_sweep(prices: DataFrame, fast: tuple[int, ...] = FAST, slow: tuple[int, ...] = SLOW) -> DataFrame:
    """The crossover backtest for every pair of average lengths with ``fast < slow``, ranked for each ticker.

    All averages come from one pass over a ticker's bars. Of each pair only the bars around a change of the averages'
    order go on, and those next to a gap or an end: the others neither signal nor value a trade.
    """
    w = series_window()
    bars = with_trailing_means(prices.select("ticker", "date", "close"), "close", sorted({*fast, *slow}), w)
    lengths = [(a, b) for a in fast for b in slow if a < b]
    pairs = F.array(*[F.struct(F.lit(a).alias("fast"), F.lit(b).alias("slow"), F.col(f"mean_{a}").alias("a"), F.col(f"mean_{b}").alias("b")) for a, b in lengths])
    above = F.array(*[is_above(f"mean_{a}", f"mean_{b}") for a, b in lengths])
    bars = bars.select("ticker", "date", "close", pairs.alias("pairs"), above.alias("above"))
    bars = bars.select("*", F.lag("above").over(w).alias("before"), F.lead("above").over(w).alias("after"))
    now, before, after = F.col("above"), F.col("before"), F.col("after")
    needed = F.filter("pairs", lambda _, i: now[i].isNotNull() & (~now[i].eqNullSafe(before[i]) | after[i].isNull()))
    settings = bars.select("ticker", "date", "close", F.explode(needed).alias("pair")).select("ticker", "date", "close", "pair.*")
    keys = ("ticker", "fast", "slow")
    tested = crossover_backtest(crossover_signals(settings, "a", "b", keys=keys), keys)
    best = Window.partitionBy("ticker").orderBy(F.desc(F.round("total_return", 8)), "fast", "slow")
    return tested.select(*keys, "n_trades", "total_return", "win_rate", F.row_number().over(best).alias("rank"))


def event_study(prices: DataFrame, signals: DataFrame, spikes: DataFrame, benchmark: str = "^TMX", horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Mean returns some bars after buy signals, sell signals and volume spikes, and what exceeds the benchmark's.

    An event counts at a horizon if the ticker and the benchmark have closes on both days. ``t_stat`` tests
    whether the mean excess differs from 0.
    """
    w = series_window()
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("date", h).over(w).alias("end"), F.lead("close", h).over(w).alias("end_close")) for h in horizons])
    ahead = prices.select("ticker", "date", "close", later.alias("later"))
    events = signals.filter("signal is not null").select("ticker", "date", F.col("signal").alias("event"))
    events = events.unionByName(spikes.filter("is_spike").select("ticker", "date", F.lit("SPIKE").alias("event")))
    events = events.filter(F.col("ticker") != benchmark).join(ahead, ["ticker", "date"])
    events = events.select("event", "date", "close", F.explode("later").alias("later")).select("event", "date", "close", "later.*")
    index = prices.filter(F.col("ticker") == benchmark)
    events = events.join(index.select("date", F.col("close").alias("index_start")), "date")
    events = events.join(index.select(F.col("date").alias("end"), F.col("close").alias("index_end")), "end")
    gained = F.try_divide("end_close", "close") - 1
    excess = gained - (F.try_divide("index_end", "index_start") - 1)
    counted = events.select("event", "horizon", gained.alias("gained"), excess.alias("excess")).filter("excess is not null")
    spread = F.when(F.stddev_samp("excess") > 0, F.stddev_samp("excess"))
    found = counted.groupBy("event", "horizon").agg(
        F.count("*").alias("n_events"), F.avg("gained").alias("mean_return"), F.avg("excess").alias("mean_excess"),
        F.avg((F.col("excess") > 0).cast("double")).alias("hit_rate"), (F.avg("excess") / (spread / F.sqrt(F.count("*")))).alias("t_stat"),
    )
    grid = prices.sparkSession.createDataFrame([(e, h) for e in ("BUY", "SELL", "SPIKE") for h in horizons], "event string, horizon int")
    return grid.join(found, ["event", "horizon"], "left").fillna(0, ["n_events"])


def volatility_inputs(metrics: DataFrame) -> DataFrame:
    """``INPUTS`` of each bar with a 30-day volatility, and its ``future_vol`` and the date that is known from.

    ``usual_vol`` is the ticker's mean so far, and ``market_vol`` that of all tickers on the day. None of
    them uses anything after the bar's date.
    """
    w = series_window()
    future = F.lead(F.struct("volatility_30d", "date"), AHEAD).over(w)
    bars = metrics.select("ticker", "date", "volatility_30d", "volatility_7d", future["volatility_30d"].alias("future_vol"), future["date"].alias("known_on"))
    bars = bars.filter("volatility_30d is not null")
    so_far = F.avg("volatility_30d").over(w.rowsBetween(Window.unboundedPreceding, 0))
    market = bars.groupBy("date").agg(F.avg("volatility_30d").alias("market_vol"))
    return bars.withColumn("usual_vol", so_far).join(market, "date").fillna(0.0, INPUTS)


def volatility_forecast(metrics: DataFrame, split: str, path: str) -> DataFrame:
    """Forecast of each bar's volatility 30 bars later, from ``split`` on, by a linear model of earlier bars.

    The model learns from bars whose future volatility was known before ``split``, and is saved to ``path``;
    ``forecast`` applies a saved one.
    """
    known = volatility_inputs(metrics)
    rows = VectorAssembler(inputCols=INPUTS, outputCol="inputs")
    learned = known.filter((F.col("known_on") < F.lit(split)) & F.col("future_vol").isNotNull())
    LinearRegression(featuresCol="inputs", labelCol="future_vol", regParam=1e-6).fit(rows.transform(learned)).save(path)
    return forecast(known.filter(F.col("date") >= F.lit(split)), path)


def forecast(bars: DataFrame, path: str) -> DataFrame:
    """``ticker, date, volatility_30d, future_vol, predicted_vol`` of bars with ``INPUTS``, by the model saved at ``path``."""
    model = LinearRegressionModel.load(path).setPredictionCol("predicted").setFeaturesCol("inputs")
    scored = model.transform(VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(bars))
    return scored.select("ticker", "date", "volatility_30d", "future_vol", F.greatest(F.lit(0.0), "predicted").alias("predicted_vol"))
