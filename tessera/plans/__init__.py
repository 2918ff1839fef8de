"""Plans: layer jobs that read and publish tables, and named queries over a
folder of raw tabs."""
