"""Models for the brewery directory: imputation, entity matching, clustering and forecasting."""
