"""A training mix: which documents to take, and how often, to meet target weights.

Documents may belong to several sources at once. They are added up by the set of
sources they belong to, a small table however large the corpus is; a min-cost
flow routes the words of each set to the quotas of its sources, where every
further repetition of the same words costs more than the one before. The flow
fixes how often each set is used, and a seeded order picks the documents of the
last, partial pass, in which a document too long for what is left is passed over.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.columns import stage, whole_text

WEIGHTS = (5, 2, 1)
#: A cut is refined until at most this many documents of a set lie around it.
AROUND_CUT = 250
_BINS = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cyclic_weights(sources: list[str | None], weights: tuple[int, ...] = WEIGHTS) -> dict:
    """Weights dealt in turn to the sources, ordered by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def capped_targets(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Share the total size by weight, no source above ``repeats`` times its own size.

    What a capped source leaves over is shared among the others by weight, until
    none is above its cap.
    """
    targets, open_ = {s: 0.0 for s in sizes}, {s for s, size in sizes.items() if size > 0}
    left = float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return targets


def _groups(supply: dict[tuple, int]) -> list[list[tuple]]:
    """The sets of sources in groups that have no source in common."""
    above = {}

    def top(source):
        while above.setdefault(source, source) != source:
            above[source] = source = above[above[source]]
        return source

    for members in supply:
        for source in members[1:]:
            above[top(source)] = top(members[0])
    groups = defaultdict(list)
    for members in supply:
        groups[top(members[0])].append(members)
    return list(groups.values())


def route(supply: dict[tuple, int], quotas: dict, repeats: int = 3) -> dict[tuple, int]:
    """Words to take from each set of sources, so that repetitions cost least.

    Sources that no document ties together are served apart, so the work grows with
    the sizes of tied groups and not with the number of sources. A source on its own
    gets its quota, as far as its words last.
    """
    taken = {}
    for group in _groups(supply):
        if len(group) == 1 and len(group[0]) == 1:
            taken[group[0]] = min(repeats * supply[group[0]], round(quotas[group[0][0]]))
        else:
            own = {source: quotas[source] for members in group for source in members}
            taken |= _flow({members: supply[members] for members in group}, own, repeats)
    return taken


def _flow(supply: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """A min-cost flow from sets of sources to the quotas of these sources.

    The first pass over a set's words is free, the second costs 1 a word, the third
    2. Cheapest augmenting paths are followed until the quotas are met or nothing
    is left to route.
    """
    cost, room, near = {}, {}, defaultdict(set)

    def arc(a, b, capacity, price):
        cost[a, b], cost[b, a] = price, -price
        room[a, b] = room.get((a, b), 0) + capacity
        room.setdefault((b, a), 0)
        near[a].add(b)
        near[b].add(a)

    for members, words in supply.items():
        for again in range(repeats):
            arc("from", ("pass", members, again), words, again)
            arc(("pass", members, again), ("set", members), words, 0)
        for source in members:
            arc(("set", members), ("source", source), repeats * words, 0)
    for source, quota in quotas.items():
        arc(("source", source), "to", round(quota), 0)
    while path := _cheapest(cost, room, near):
        most = min(room[step] for step in path)
        for a, b in path:
            room[a, b] -= most
            room[b, a] += most
    return {members: sum(room[("pass", members, again), "from"] for again in range(repeats))
            for members in supply}


def _cheapest(cost: dict, room: dict, near: dict) -> list:
    """The arcs of a cheapest path that has room, or none."""
    best, came, queue = {"from": 0}, {}, deque(["from"])
    while queue:
        a = queue.popleft()
        for b in near[a]:
            if room[a, b] > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                best[b], came[b] = best[a] + cost[a, b], a
                queue.append(b)
    path, b = [], "to"
    while b in came:
        path.append((came[b], b))
        b = came[b]
    return path


def _near_cut(draws: DataFrame, open_: dict[int, tuple[float, int]]) -> dict[int, tuple[float, float, int]]:
    """For each set, the stretch of draws around its cut and the words still to take in it.

    ``open_`` has where each set goes on and the words it still needs; documents
    larger than that are passed over. Each step counts the words in 256 bins of the
    stretches and goes on with the bin in which a quota runs out, so the driver only
    sees a few sums per set.
    """
    most = {k: left for k, (_, left) in open_.items()}
    open_ = {k: (lo, 1.0, left) for k, (lo, left) in open_.items()}
    cuts = {}
    for _ in range(6):
        if not open_:
            break
        width = lambda k: (open_[k][1] - open_[k][0]) / _BINS
        ranges = draws.sparkSession.createDataFrame(
            [(k, *open_[k][:2], width(k), most[k]) for k in open_],
            "set_no int, lo double, hi double, width double, most long")
        # One row per set of sources, as many as the flow had.
        sums = (draws.join(F.broadcast(ranges), "set_no")
                .where("draw >= lo and draw < hi and size > 0 and size <= most")
                .groupBy("set_no", F.least(F.floor((F.col("draw") - F.col("lo")) / F.col("width")),
                                           F.lit(_BINS - 1)).alias("bin"))
                .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect())
        bins = defaultdict(list)
        for row in sums:
            bins[row["set_no"]].append((row["bin"], row["words"], row["n"]))
        for k in list(open_):
            lo, hi, left = open_[k]
            if sum(n for _, _, n in bins[k]) <= AROUND_CUT:
                cuts[k] = open_.pop(k)
                continue
            for at, words, _ in sorted(bins[k]):
                if words > left:
                    start = lo + at * width(k)
                    end = hi if at == _BINS - 1 else lo + (at + 1) * width(k)
                    open_[k] = (start, end, left)
                    break
                left -= words
            else:
                cuts[k] = (hi, hi, left)
                open_.pop(k)
    return cuts | open_


def _fill(draws: DataFrame, quotas: dict[int, int], room: dict[int, int]) -> tuple[list, list, dict]:
    """Take the documents of each set in the order of their draws wherever they fit.

    A document larger than what is left of the quota is passed over and the ones
    after it are still tried. Only when all were tried does the next pass take
    documents again, up to ``room`` times. Returns stretches of draws (set, from,
    to, largest size) and single draws (set, draw, largest size) to take once more,
    and the words each set still lacks.
    """
    spark, stretches, single = draws.sparkSession, [], []
    at = {k: (0.0, left) for k, left in quotas.items() if left > 0 and room[k] > 0}
    passes, lacking = dict.fromkeys(at, 1), {}
    while at:
        cuts = _near_cut(draws, at)
        stretches += [(k, at[k][0], lo, at[k][1]) for k, (lo, _, _) in cuts.items() if lo > at[k][0]]
        table = spark.createDataFrame([(k, lo, hi, at[k][1]) for k, (lo, hi, _) in cuts.items()],
                                      "set_no int, lo double, hi double, most long")
        # About AROUND_CUT documents of each set. Repeated rows share their draw and are taken alike.
        around = defaultdict(list)
        for row in (draws.join(F.broadcast(table), "set_no")
                    .where("draw >= lo and draw < hi and size > 0 and size <= most")
                    .groupBy("set_no", "draw").agg(F.sum("size").alias("words")).collect()):
            around[row["set_no"]].append((row["draw"], row["words"]))
        for k, (_, hi, left) in cuts.items():
            most = at[k][1]
            for draw, words in sorted(around[k]):
                if words <= left:
                    single.append((k, draw, most))
                    left -= words
            at[k] = (hi, left)
            if hi >= 1.0:
                at[k], passes[k] = (0.0, left), passes[k] + 1
            if left <= 0 or passes[k] > room[k]:
                lacking[k] = at.pop(k)[1]
    return stretches, single, lacking


def _taken(draws: DataFrame, stretches: list, single: list) -> DataFrame:
    """``draws`` with ``repeats``: the full passes and what :func:`_fill` takes besides."""
    spark = draws.sparkSession
    ranges = (spark.createDataFrame(stretches, "set_no int, lo double, hi double, most long").groupBy("set_no")
              .agg(F.collect_list(F.struct("lo", "hi", "most")).alias("ranges")))
    picks = (spark.createDataFrame(single, "set_no int, draw double, most long").groupBy("set_no", "draw")
             .agg(F.collect_list("most").alias("picks")))
    times = F.expr("""passes
        + coalesce(cardinality(filter(ranges, r -> draw >= r.lo and draw < r.hi and size > 0 and size <= r.most)), 0)
        + coalesce(cardinality(filter(picks, most -> size > 0 and size <= most)), 0)""")
    return (draws.join(F.broadcast(ranges), "set_no", "left").join(F.broadcast(picks), ["set_no", "draw"], "left")
            .select(*draws.columns, times.alias("repeats")))


def select_documents(members: DataFrame, quotas: dict, run_dir: str, seed: int = 0,
                     repeats: int = 3) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``size``, ``sources``, ``repeats``.

    ``members`` has ``doc_id``, ``size`` in words and ``sources``, the distinct
    sources of the document in order. The result depends on the ids and the seed
    only. Documents without words are taken 0 times.
    """
    spark = members.sparkSession
    # As many rows as there are combinations of sources.
    sets = members.groupBy("sources").agg(F.sum("size").alias("words")).collect()
    sets = sorted(((tuple(r["sources"]), r["words"] or 0) for r in sets),
                  key=lambda s: [(x is None, x or "") for x in s[0]])
    flow = route(dict(sets), quotas, repeats)
    plan = [(i, list(m), min(flow[m] // words, repeats) if words else 0, flow[m] % words if words else 0)
            for i, (m, words) in enumerate(sets)]
    plan = [(i, m, passes, 0 if passes == repeats else left) for i, m, passes, left in plan]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    numbers = spark.createDataFrame([(i, m, int(p)) for i, m, p, _ in plan],
                                    "set_no int, members array<string>, passes int")
    draws = stage(members.withColumn("draw", draw).join(F.broadcast(numbers), F.expr("sources <=> members"))
                  .select("doc_id", "size", "sources", "draw", "set_no", "passes"), run_dir, "draws")
    stretches, single, lacking = _fill(draws, {i: int(left) for i, _, _, left in plan},
                                       {i: repeats - int(passes) for i, _, passes, _ in plan})
    # What is left fits no document. The smallest one is taken all the same if that is nearer.
    lacks = spark.createDataFrame([(k, int(left)) for k, left in lacking.items() if left > 0], "set_no int, left long")
    least = (_taken(draws, stretches, single).join(F.broadcast(lacks), "set_no")
             .where(F.col("size").between(1, 2 * F.col("left") - 1) & (F.col("repeats") < repeats))
             .groupBy("set_no", "draw", "left").agg(F.sum("size").alias("words"), F.max("repeats").alias("had"))
             .where("words < 2 * left")
             .groupBy("set_no", "left").agg(F.min(F.struct("words", "had", "draw")).alias("least")).collect())
    single += [(r["set_no"], r["least"]["draw"], 2 * r["left"] - 1) for r in least]
    return _taken(draws, stretches, single).select("doc_id", "size", "sources", "repeats")


def mix_sources(docs: DataFrame, run_dir: str, weights: tuple[int, ...] = WEIGHTS, seed: int = 0,
                repeats: int = 3) -> DataFrame:
    """A mix as large as the corpus whose sources have the given weights.

    Returns ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` (both of
    the source) and ``repeats``, how often the document is taken. A null source is
    a source of its own and null texts have no words. An empty table gives an
    empty result. Repeated rows are taken alike.
    """
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), run_dir, "sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = capped_targets(sizes, cyclic_weights(list(sizes), weights), repeats)
    chosen = select_documents(sized.select("doc_id", "size", F.array("source").alias("sources")),
                              targets, run_dir, seed, repeats)
    table = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size long, target double")
    return (chosen.withColumn("source", F.col("sources")[0]).drop("sources").alias("c")
            .join(F.broadcast(table).alias("t"), F.expr("c.source <=> t.source"))
            .select("doc_id", "size", "c.source", "source_size", "target", "repeats"))
