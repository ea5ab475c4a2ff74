-- Training rows with all six features and the label.
SELECT cadence, elevation, distance, temperature, humidity, aqi, heart_rate FROM historical_runs
WHERE cadence IS NOT NULL AND elevation IS NOT NULL AND distance IS NOT NULL AND temperature IS NOT NULL
  AND humidity IS NOT NULL AND aqi IS NOT NULL AND heart_rate IS NOT NULL
