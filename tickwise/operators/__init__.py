"""Pure DataFrame -> DataFrame transforms: bars, indicators, features, alerts, options, research."""
