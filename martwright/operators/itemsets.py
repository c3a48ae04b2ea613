"""Level-wise mining of frequent itemsets of any size.

MLlib's FP-growth builds each item's whole prefix tree in one task, which limits both parallelism
and input size when there are only a few dozen items. Here each pass scans the distinct baskets,
extends only the itemsets that are already frequent, and shuffles only counts.
"""

from pyspark.sql import DataFrame

from martwright.operators.frames import project, union_by_name, summarize
from martwright.operators.joins import broadcast_if_small, join_lookup
from martwright.storage import checkpoint


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return (members, baskets) for the itemsets found in at least ``min_count`` baskets.

    Each input row has a sorted array of distinct ``items`` and the number of ``baskets`` it
    represents. The input is scanned once per itemset size, so it should be materialized.
    """
    occurrences = project(
        baskets, "baskets", members="slice(items, 1, 0)", rest="items"
    )
    itemsets_by_size = []
    while True:
        occurrences = project(
            project(occurrences, "*", "posexplode(rest) AS (place, item)"),
            "baskets",
            members="concat(members, array(item))",
            rest="slice(rest, place + 2, size(rest))",
        )
        counts = summarize(occurrences, "members", baskets="sum(baskets)")
        itemsets_by_size.append(checkpoint(counts.where(f"baskets >= {min_count}")))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if (itemset_count := itemsets_by_size[-1].count()) <= len(itemsets_by_size):
            return union_by_name(itemsets_by_size)
        frequent = broadcast_if_small(
            itemsets_by_size[-1].select("members"), itemset_count
        )
        occurrences = join_lookup(occurrences, frequent, "members")
