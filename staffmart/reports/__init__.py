"""Reports on job outcomes, pay and productivity.

Unless documented otherwise, ``records`` are employee records with exact duplicates removed and
missing values left unfilled. Strings are compared exactly, and nulls form their own group.
"""
