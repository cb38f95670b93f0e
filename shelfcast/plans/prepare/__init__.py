"""Jobs for each preparation stage, from daily sales to model-ready datasets."""
