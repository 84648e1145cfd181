"""Plans that tie the operators together: the written workspace, jobs and the pipeline."""
