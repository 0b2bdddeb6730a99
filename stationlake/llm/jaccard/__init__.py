"""An exact Jaccard similarity self-join on word shingles that partitions the shingle universe.

Based on Deng, Li, Wen and Feng (2015). ``segments`` implements the pigeonhole partitioning;
``screening``, ``allocation`` and ``verification`` contain the per-task logic; and ``join``
orchestrates the data flow between them.
"""
