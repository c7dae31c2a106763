"""Distributed model training for cases that MLlib's estimators don't cover.

MLlib handles single regressions, small parameter grids and shallow forests.
However, it fits one model at a time, so hundreds of candidates cost hundreds of scans per iteration, and its
trees don't support a minimum split size, random thresholds or depths above 30.
This package shuffles rows into chunks of bounded size and sums the
partial results from each task, with all candidates in a search sharing each scan. The algorithms are
independent of table size and cluster size.
"""
