"""Reports over the star view.

The view is at item grain, so averages over lines weight each order by its item count. An order
without a review has a score of 0, which is included in averages unless the report says otherwise.
"""
