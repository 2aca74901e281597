"""Churn, customer value and regression models, with evaluation, explainability and scoring."""
