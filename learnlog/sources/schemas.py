"""Declared schemas of every input table; no input schema is inferred."""

from pyspark.sql import types as T

ANSWER_LOG = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("test_id", T.StringType()),
    T.StructField("answer", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("tag", T.IntegerType()),
])

# Column names of the answer log as exported by the practice platform (CSV header).
CSV_ANSWER_COLUMNS = {
    "userID": "user_id",
    "assessmentItemID": "item_id",
    "testId": "test_id",
    "answerCode": "answer",
    "Timestamp": "ts",
    "KnowledgeTag": "tag",
}

CONTENT_LOG = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("content_id", T.IntegerType()),
    T.StructField("content_type_id", T.IntegerType()),
    T.StructField("task_container_id", T.IntegerType()),
    T.StructField("user_answer", T.IntegerType()),
    T.StructField("answered_correctly", T.IntegerType()),
    T.StructField("prior_question_elapsed_time", T.DoubleType()),
    T.StructField("prior_question_had_explanation", T.BooleanType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.IntegerType()),
    T.StructField("bundle_id", T.IntegerType()),
    T.StructField("correct_answer", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("tags", T.StringType()),
])

LECTURES = T.StructType([
    T.StructField("lecture_id", T.IntegerType()),
    T.StructField("tag", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("type_of", T.StringType()),
])

FOLD_PREDICTIONS = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])

RUN_SCORES = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("best_epoch", T.IntegerType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("acc", T.DoubleType()),
])

TABLES = {
    "answer_log": ANSWER_LOG,
    "scoring_log": ANSWER_LOG,
    "content_log": CONTENT_LOG,
    "questions": QUESTIONS,
    "lectures": LECTURES,
    "fold_predictions": FOLD_PREDICTIONS,
    "run_scores": RUN_SCORES,
}
