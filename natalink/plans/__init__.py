"""Jobs for the birth-weight study, composed from sources, operators and models."""
