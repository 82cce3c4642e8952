"""Feature encoding, models and model selection.

Single models are trained with MLlib. Model selection needs hundreds of small models, and MLlib would rescan the data
for each. The learners here assign a `task` id to every fold, subset or bag and fit all tasks and hyperparameter settings
in a few shared passes: each partition computes partial aggregates, and only those sums leave the executors.
"""
