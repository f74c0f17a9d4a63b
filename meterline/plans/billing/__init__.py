"""Jobs for pricing, billed spend and reconciliation against metered credits."""
