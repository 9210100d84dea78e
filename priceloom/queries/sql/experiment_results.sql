-- uses: experiment_phases
SELECT * EXCLUDE (goal, opened, shift) FROM experiment_phases WHERE shift = 0
