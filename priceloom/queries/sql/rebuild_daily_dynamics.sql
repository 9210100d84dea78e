-- uses: daily_dynamics
FROM daily_dynamics
