"""Spark-native analytics for affinity-purification mass-spectrometry experiments.

Two pipelines make up the library:

* conversion: a long precursor-level peptide report becomes the protein-by-run
  intensity matrix that interaction scorers take as input (split protein
  groups, clean values, average, pivot, label runs with baits, write the file);
* overlap: scored bait-prey interactions are thresholded and the baits' prey
  sets are intersected, sized and ranked (the numbers behind an UpSet plot).

Every step is a function from DataFrame to DataFrame built from Spark's own
expressions, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
