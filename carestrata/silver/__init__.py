"""The silver layer: flat, typed tables with one current row per resource."""
