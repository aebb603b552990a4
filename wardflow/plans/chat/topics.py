"""Topic analysis of patient messages, with unanswered rates per topic."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    when,
)

from wardflow.functions.identifiers import ACCENTED_LETTERS, UNACCENTED_LETTERS
from wardflow.functions.json import get_json_string
from wardflow.functions.times import seconds_between
from wardflow.operators.graph import find_roots
from wardflow.operators.keyed import lookup_join
from wardflow.operators.ordered import nearest, add_running_measures
from wardflow.plans.chat.documents import (
    IS_RECEIVED,
    IS_SENT,
    patient_phone,
    read_fields,
    typed_text,
    words,
)
from wardflow.sources.extract import read_table
from wardflow.sources.scratch import materialize

# Portuguese greetings, courtesies and light verbs missing from Spark's stop words. All word lists are unaccented.
STOP_WORDS = """
    oi ola bom boa dia tarde noite favor agradeco obrigado obrigada
    estarei gostaria pode poder posso preciso queria quero vou la nessa nesse
""".split()
# Stop words that negate the next word and are therefore combined with it into a single term.
NEGATIONS = ("nao", "nem", "sem")
# Known synonyms for "yes", all normalized to the first entry. Others are learned from the data.
AFFIRMATIONS = ("confirmo", "sim", "ok", "certo", "combinado", "👍")
# Regular Portuguese suffixes for nouns derived from verbs, verb inflections, and gender and number.
STEM_SUFFIXES = """
    amentos? imentos? acao acoes
    [ai]d[ao]s? [aei]ndo [aei]r(?:a|am|ei|emos|ia)? [aei]mos [ae]m ei ou
    [aeo]s? s
""".split()
NUM_TOPICS = 12
TERMS_PER_TOPIC = 5

# Fallback topics for messages with no terms (only greetings or numbers) and for those outside the top topics.
_WORDLESS, _OTHER = "", "*"


def extract_typed_messages(log: DataFrame, answer_minutes: int) -> DataFrame:
    """Return deduplicated patient text messages, flagging those whose phone got a reply within `answer_minutes`."""
    messages = read_fields(
        log.filter(f"({IS_RECEIVED} or {IS_SENT}) and nr_seq_whatsapp is null"),
        "nr_sequencia",
        "dt_registro",
        is_answer=expr(IS_SENT),
        nr_telefone=patient_phone(),
        id_mensagem=get_json_string("message.id"),
        text=typed_text(),
    )
    deduped = (
        messages.filter("is_answer or text != ''")
        .groupBy(
            "nr_telefone",
            "is_answer",
            "text",
            expr("coalesce(id_mensagem, string(nr_sequencia)) as id"),
        )
        .agg(expr("min(dt_registro) as dt_registro"))
    )
    next_answer = {
        "answered_at": nearest(
            expr("if(is_answer and nr_telefone is not null, dt_registro, null)")
        )
    }
    with_answers = add_running_measures(
        materialize(deduped),
        ["nr_telefone"],
        ["dt_registro", "is_answer", "id"],
        after=next_answer,
    )
    answered_in_time = (
        seconds_between("dt_registro", "answered_at") <= answer_minutes * 60
    )
    return with_answers.filter("not is_answer").select(
        "text", answered_in_time.eqNullSafe(True).alias("answered")
    )


def extract_terms(text_col: str) -> Column:
    """Tokenize a message into sorted, distinct terms, removing stop words other than negations."""
    accent_map = str.maketrans(ACCENTED_LETTERS.lower(), UNACCENTED_LETTERS.lower())
    stop_words = {
        word.translate(accent_map)
        for word in StopWordsRemover.loadDefaultStopWords("portuguese")
    }
    stop_pattern = "|".join(sorted(stop_words.union(STOP_WORDS).difference(NEGATIONS)))
    filtered_text = regexp_replace(
        array_join(words(text_col), " "), rf"(?<!\S)(?:{stop_pattern})(?: |$)", ""
    )
    terms = regexp_extract_all(
        filtered_text, lit(rf"(?:(?:{'|'.join(NEGATIONS)}) )?\S+"), 0
    )
    return sort_array(array_distinct(terms))


def stem_term(term_col: str) -> Column:
    """Strip a term's suffix, keeping at least three characters and any leading negation."""
    normalized = when(col(term_col).isin(*AFFIRMATIONS), AFFIRMATIONS[0]).otherwise(
        col(term_col)
    )
    return regexp_replace(
        normalized, rf"(?<=\S{{3}})(?:{'|'.join(STEM_SUFFIXES)})$", ""
    )


def learn_synonyms(stems: DataFrame) -> DataFrame:
    """Map stems to more frequent synonyms by co-occurrence, given (stem, leader, is_alone, messages) rows.

    A stem is linked to the `leader` of the majority of its multi-stem messages, provided they make up at least 5% of
    all its messages. The leader must appear alone in at least 25% of its own messages, so that a generic word such as
    "consulta" does not merge unrelated requests. Returns (node, root) rows.
    """
    stem_counts = stems.groupBy("stem").agg(
        expr("sum(messages) uses"), expr("sum(if(is_alone, messages, 0)) alone")
    )
    eligible_leaders = stem_counts.filter("4 * alone >= uses").selectExpr(
        "stem as leader"
    )
    pair_counts = (
        stems.filter("stem != leader")
        .groupBy("stem", "leader")
        .agg(F.sum("messages").alias("together"))
    )
    frequent_pairs = lookup_join(pair_counts, stem_counts, "stem").filter(
        "2 * together > uses - alone and 20 * together >= uses"
    )
    edges = lookup_join(
        frequent_pairs, eligible_leaders, "leader", "left_semi"
    ).selectExpr("stem as node", "leader as parent")
    return find_roots(materialize(edges)).drop("steps")


def assign_topics(messages: DataFrame, topics: int) -> DataFrame:
    """Return one row per distinct term set (`words`), with its message counts, an example and its `topic`.

    A term set's `leader` is its stem with the highest document frequency, and its topic is that stem's canonical
    synonym. The top `topics` topics by message count are kept, and the rest are grouped into one. Counting uses joins
    instead of a model with a fixed vocabulary, so every word is included.
    """
    term_sets = messages.groupBy(extract_terms("text").alias("words")).agg(
        expr("count(*) as messages"),
        expr("count_if(not answered) as unanswered"),
        expr("min(struct(length(text), text)).text as example"),
    )
    term_sets = materialize(
        term_sets.withColumn("wording", monotonically_increasing_id())
    )
    terms = term_sets.select("wording", "messages", explode("words").alias("word"))
    stems = terms.select(
        "wording", "messages", stem_term("word").alias("stem")
    ).distinct()
    with_leader = materialize(
        lookup_join(
            stems, stems.groupBy("stem").agg(F.sum("messages").alias("uses")), "stem"
        )
        .groupBy("wording", "messages")
        .agg(
            expr("max(struct(uses, stem)).stem as leader"),
            collect_list("stem").alias("stems"),
        )
    )
    synonyms = learn_synonyms(
        with_leader.selectExpr(
            "*", "size(stems) = 1 as is_alone", "explode(stems) as stem"
        )
    )
    with_topic = lookup_join(
        with_leader, synonyms.toDF("leader", "root"), "leader"
    ).withColumn("topic", coalesce("root", "leader"))
    top_topics = (
        with_topic.groupBy("topic")
        .agg(F.sum("messages").alias("size"))
        .orderBy(desc("size"), "topic")
        .limit(topics)
    )
    assignments = lookup_join(with_topic, top_topics, "topic", "left_semi").select(
        "wording", "topic"
    )
    fallback_topic = when(size("words") > 0, _OTHER).otherwise(_WORDLESS)
    return (
        term_sets.join(assignments, "wording", "left")
        .withColumn("topic", coalesce("topic", fallback_topic))
        .drop("wording")
    )


def summarize_topics(term_sets: DataFrame) -> DataFrame:
    """Return one row per topic, ranked by message count, with its top terms, an example message and its counts."""
    frequency_window = Window.partitionBy("topic").orderBy(desc("uses"), "word")
    top_terms = (
        term_sets.withColumn("word", explode("words"))
        .groupBy("topic", "word")
        .agg(expr("sum(messages) as uses"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(rank, word))).word, ', ') as ds_termos"
            )
        )
    )
    totals = term_sets.groupBy("topic").agg(
        expr("max(struct(messages, example)).example as ds_exemplo"),
        expr("sum(messages) as qt_mensagens"),
        expr("sum(unanswered) as qt_sem_resposta"),
    )
    # The collected array holds only one element per topic.
    ranked_expr = "sort_array(collect_list(struct(qt_mensagens, ds_exemplo, ds_termos, qt_sem_resposta)), false) as ranked"
    return (
        totals.join(top_terms, "topic", "left")
        .agg(expr(ranked_expr), expr("sum(qt_mensagens) as messages"))
        .selectExpr("messages", "posexplode(ranked) as (place, topic)")
        .selectExpr(
            "place + 1 as nr_topico",
            "topic.ds_termos",
            "topic.ds_exemplo",
            "topic.qt_mensagens",
            "topic.qt_mensagens / messages as pr_mensagens",
            "topic.qt_sem_resposta",
            "topic.qt_sem_resposta / topic.qt_mensagens as pr_sem_resposta",
        )
    )


def message_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = NUM_TOPICS,
    answer_minutes: int = 30,
) -> DataFrame:
    """Group patient messages into `topics` topics plus a remainder; large, unanswered ones are auto-reply candidates."""
    messages = extract_typed_messages(
        read_table(spark, data_dir, "tbl_whatsapp_log"), answer_minutes
    )
    return summarize_topics(materialize(assign_topics(messages, topics)))
