from variantlake.cli import main
from variantlake.llm import jobs

main(modules=[jobs])
