"""learnlog: answer-log analytics on Spark.

Turns logs of who answered which question, when, and whether they were
right into history, attempt, timing and difficulty features, per-learner
sequences, learner-level splits, boosted-tree models, ensembles and
profiles. Every operator is a ``DataFrame -> DataFrame`` function that
Catalyst plans; jobs in :mod:`learnlog.plans` compose them.
"""

__version__ = "0.1.0"
