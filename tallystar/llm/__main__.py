from tallystar.cli import main
from tallystar.llm import jobs

COMMANDS = (
    jobs.archive_pages,
    jobs.count_document_tokens,
    jobs.group_similar_documents,
    jobs.pack_documents,
    jobs.rate_fluency,
    jobs.rate_toxicity,
    jobs.remove_repeated_passages,
    jobs.report_contamination,
    jobs.report_personal_data,
    jobs.search_embeddings,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in COMMANDS})
