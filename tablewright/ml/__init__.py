"""Feature engineering and model training, validation, tuning, selection and explanation.

Every fitted model is a standard ``pyspark.ml.PipelineModel`` that can be saved and loaded.
Classifiers add a ``probabilities`` array column, and regressors add a numeric ``predicted`` column.
"""
