"""DataFrame-in, DataFrame-out operators that compose with `DataFrame.transform`.

Operators handle two kinds of group. A *daily series* has at most one row per date, so its size is
bounded by the date range regardless of fleet size; window functions and arrays are used on these
groups. Any other group, such as a plant's sheet rows or a meter across the fleet, is unbounded and
is only processed with partial aggregation or split into shards.
"""
