"""Workforce models for weighting, effect estimation, segmentation and prediction.

Unless documented otherwise, ``records`` are employee records with exact duplicates removed and no
missing values imputed.
"""
