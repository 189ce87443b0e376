"""Skew-resistant joins, windows and statistics.

A single test rig, file, topic partition or operating regime can account for a third of a table. A plain
window or join on such a hot key would shuffle all of its rows to one task; these utilities keep them distributed.
"""
