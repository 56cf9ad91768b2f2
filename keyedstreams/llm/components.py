"""Connected components of a distributed graph, labelled by their smallest node."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedstreams.session import work_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no rework."""
    folder = work_dir(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) with the same components as the links ``a``-``b``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    inner = label != np.arange(len(nodes))
    return nodes[inner], nodes[label[inner]]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links in the first two columns.

    Nodes are of an orderable type; links may be repeated, reversed or loops.
    Links are turned into stars around each component's smallest node: in turn,
    every node ties its larger neighbours, then its smaller ones, to the
    smallest node it knows.  The number of rounds grows with the logarithm of
    the longest path.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    both = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = saved(both.where("u != v").distinct())
    state = _state(links)
    while state[0]:
        around = links.union(links.select("v", "u"))
        large = (around.join(_least(around), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        near = large.join(_least(large), "u")
        small = near.select("u", F.col("m").alias("v")).union(
            near.where("v != m").select("v", "m"))
        links, before = saved(small.distinct()), state
        state = _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes, which tell whether a round changed any."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                 .first())
